"""Language-model scoring with Brown's class-based bigrams.

Every word of the training texts has a class.  The most frequent words get theirs by exchange
clustering: each word in turn moves to the class that raises the likelihood of the corpus's
bigrams most, until none moves.  Each rarer word then joins the class that makes its
occurrences most likely, by the classes of all its neighbours.  A word's probability is that
of its class after the class before, times that of the word within its class, with one added
to each count.  Words never seen count as one more word of the class with the most words.

Counts and classes cover the whole training corpus.  They stay in a stored table by word; only
words that make up at least one in ``HEAD_SHARE`` of all tokens are sent to the tasks, and there
can't be more than ``HEAD_SHARE`` of those.  All rarer words find theirs by a join.  A word that is
frequent only in texts that weren't learned from is among them; adaptive execution splits its rows.

The words that the exchange moves and their classes grow with the corpus, by :func:`exchange_size`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adcredit.llm.text import in_fold, map_texts, read_table, utf8_groups
from adcredit.sources.storage import materialize

HEAD_SHARE = 1_000_000
#: Words, and neighbours of words, that a counting task holds before it hands its counts on.
HELD_WORDS = 300_000
HELD_NEIGHBOURS = 2_000_000
HELD_PAIRS = 4_000_000


def exchange_size(chars: int) -> tuple[int, int]:
    """How many words the exchange moves for a corpus of so many characters, and between how many classes.

    1,000 words and 47 classes for 0.1 GB, 5,600 and 112 for 0.1 TB, 32,000 and 268 for 100 TB.
    """
    words = max(1, int(10 * chars ** 0.25))
    return words, int(1.5 * words ** 0.5)


def _numbers_to(largest: int) -> np.dtype:
    """The smallest type for whole numbers up to ``largest``."""
    return np.min_scalar_type(largest)


def _add_up(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of what each has in ``n``."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, n, len(distinct)).astype(np.int64)


@dataclass(frozen=True)
class Bigrams:
    """How often words follow each other: ``n`` times ``second`` after ``first``, in order of ``first``."""

    words: int
    first: np.ndarray
    second: np.ndarray
    n: np.ndarray

    def between(self, of: np.ndarray) -> np.ndarray:
        """The same counts for classes, given that of each word."""
        classes = int(of.max()) + 1
        return np.bincount(of[self.first] * classes + of[self.second], self.n, classes * classes).reshape(classes, classes)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words of the texts: runs without ASCII white space, A-Z lower-cased."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        rows = lambda: pa.RecordBatch.from_pydict({
            "word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
        for batch in batches:
            for _, texts in utf8_groups(batch):
                counts.update(b"\n".join(texts).lower().split())
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_bigrams(docs: DataFrame, place: dict[bytes, int]) -> Bigrams:
    """Bigrams of all texts.

    ``place`` numbers the clustered words; then come the class of all other words and the
    end of a text, which also comes before its first word.
    """
    size, other, end = len(place) + 2, len(place), len(place) + 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64)
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in held], names=["pair", "n"])
        for batch in batches:
            for _, texts in utf8_groups(batch):
                pairs = [held[0]]
                for text in texts:
                    ids = np.array([end, *[place.get(w, other) for w in text.lower().split()], end])
                    pairs.append(ids[:-1] * size + ids[1:])
                keys = np.concatenate(pairs)
                held = _add_up(keys, np.concatenate([held[1], np.ones(len(keys) - len(held[0]), np.int64)]))
                if len(held[0]) > HELD_PAIRS:
                    yield rows()
                    held = np.empty(0, np.int64), np.empty(0, np.int64)
        yield rows()

    rows = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = _add_up(rows["pair"].to_numpy(), rows["n"].to_numpy())
    return Bigrams(size, pairs // size, pairs % size, n.astype(np.float64))


def exchange_classes(bigrams: Bigrams, classes: int) -> np.ndarray:
    """Class of each word by the exchange algorithm; the last two words stay classes of their own."""
    words = bigrams.words - 2
    classes = max(1, min(classes, words))
    # The most frequent words begin with a class each, and all others share the last.
    of = np.append(np.minimum(np.arange(words), classes - 1), [classes, classes + 1])
    counts = bigrams.between(of)
    by_second = np.argsort(bigrams.second, kind="stable")
    ends = [np.searchsorted(x, np.arange(words + 1)).tolist() for x in (bigrams.first, bigrams.second[by_second])]
    entropy = lambda x: x * np.log(np.maximum(x, 1))
    # A gain above rounding errors: each move then raises the likelihood, so the moves come to an end.
    least = 1e-9 + 1e-12 * entropy(bigrams.n.sum())
    moved = 1
    while moved:
        moved = 0
        for word in range(words):
            next_ones, last_ones = slice(*ends[0][word:word + 2]), by_second[slice(*ends[1][word:word + 2])]
            followers, n = bigrams.second[next_ones], bigrams.n[next_ones]
            after = np.bincount(of[followers], n, classes + 2)
            before = np.bincount(of[bigrams.first[last_ones]], bigrams.n[last_ones], classes + 2)
            itself, old = n[followers == word].sum(), of[word]
            after[old] -= itself
            before[old] -= itself
            counts[old] -= after
            counts[:, old] -= before
            counts[old, old] -= itself
            # Gain in log likelihood of joining each class.
            rows = entropy(counts + after) - entropy(counts)
            columns = entropy(counts + before[:, None]) - entropy(counts)
            both = entropy(counts.diagonal() + after + before + itself) - entropy(counts.diagonal())
            # The word's neighbours count in the margins of their classes wherever it goes.
            left, right = counts.sum(axis=1) + before, counts.sum(axis=0) + after
            gain = (rows.sum(axis=1) - rows.diagonal() + columns.sum(axis=0) - columns.diagonal() + both
                    - entropy(left + after.sum() + itself) + entropy(left) - entropy(right + before.sum() + itself) + entropy(right))[:classes]
            best = int(gain.argmax()) if gain.max() > gain[old] + least else old
            of[word] = best
            counts[best] += after
            counts[:, best] += before
            counts[best, best] += itself
            moved += best != old
    return of


def join_classes(docs: DataFrame, place: dict[bytes, int], of: np.ndarray, bigrams: Bigrams) -> DataFrame:
    """``word``, ``n`` and ``class`` of all words that are not in ``place``.

    ``of`` has the classes of the words in ``place``, of all others and of the end of a text.
    """
    other, end, slots = len(place), len(place) + 1, int(of[-1]) + 1
    pairs = bigrams.between(of) + 0.1
    classes, number = slots - 2, _numbers_to(2 * slots - 1)
    # How well each class explains one neighbour: first those before the word, then those after it.
    fit = np.concatenate([np.log(pairs[:, :classes] / pairs.sum(axis=0)[:classes]),
                          np.log(pairs[:classes] / pairs.sum(axis=1)[:classes, None]).T])

    def neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        keys = [np.empty(0, np.int64)]
        held = 0

        def rows() -> pa.RecordBatch:
            found = np.sort(np.concatenate(keys))
            ends = number.itemsize * np.cumsum(np.append(0, np.bincount(found // (2 * slots), minlength=len(numbers))))
            packed = (found % (2 * slots)).astype(number)
            return pa.RecordBatch.from_pydict({
                "word": pa.array(numbers.keys(), pa.binary()),
                "slots": pa.Array.from_buffers(pa.binary(), len(numbers), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(packed)])})

        for batch in batches:
            for _, texts in utf8_groups(batch):
                for text in texts:
                    words = text.lower().split()
                    ids = np.array([end, *[place.get(w, other) for w in words], end])
                    at, path = np.flatnonzero(ids == other), of[ids]
                    first = 2 * slots * np.array([numbers.setdefault(words[i - 1], len(numbers)) for i in at.tolist()], np.int64)
                    keys += [first + path[at - 1], first + slots + path[at + 1]]
                    held += 2 * len(at)
                    if len(numbers) > HELD_WORDS or held > HELD_NEIGHBOURS:
                        yield rows()
                        numbers.clear()
                        keys[1:], held = [], 0
        yield rows()

    def best(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the sorted rows of each word; the last word of a batch may go on in the next."""
        last, held = [], np.zeros((0, 2 * slots))

        def made(words: list[bytes], near: np.ndarray) -> pa.RecordBatch:
            # Each occurrence has one neighbour before it.
            return pa.RecordBatch.from_pydict({
                "word": pa.array(words, pa.binary()), "n": pa.array(near[:, :slots].sum(axis=1).astype(np.int64)),
                "class": pa.array((near @ fit).argmax(axis=1).astype(np.int32))})

        for batch in batches:
            if not batch.num_rows:
                continue
            words, packed = batch.column(0), batch.column(1)
            new = np.append(True, pc.not_equal(words.slice(1), words.slice(0, len(words) - 1)).to_numpy(zero_copy_only=False))
            names = words.filter(pa.array(new)).to_pylist()
            which = np.repeat(np.cumsum(new) - 1, pc.binary_length(packed).to_numpy() // number.itemsize)
            key = 2 * slots * which + np.frombuffer(b"".join(packed.to_pylist()), number)
            near = np.bincount(key, minlength=2 * slots * len(names)).reshape(-1, 2 * slots).astype(np.float64)
            if last == names[:1]:
                near[0] += held[0]
            else:
                yield made(last, held)
            yield made(names[:-1], near[:-1])
            last, held = names[-1:], near[-1:]
        yield made(last, held)

    return (docs.select("text").mapInArrow(neighbours, "word binary, slots binary")
            .repartition("word").sortWithinPartitions("word").mapInArrow(best, "word binary, n long, class int"))


@dataclass(frozen=True)
class ClassModel:
    """A trained model: the stored counts and classes of all words, and tables for the frequent ones."""

    counts: DataFrame
    tokens: int             # all training tokens, ends included
    kinds: int              # distinct ones
    place: dict[bytes, int]  # number of each frequent word
    classes: np.ndarray     # class of each frequent word, then of words never seen and of the end
    seen: np.ndarray        # count of each, 0 for words never seen
    sizes: np.ndarray       # tokens of each class, with one added for each of its words
    follows: np.ndarray     # log10 of a class's probability after another


def _path_type(model: ClassModel) -> np.dtype:
    return _numbers_to(int(model.classes.max()))


def class_paths(docs: DataFrame, model: ClassModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The classes of each text's tokens in order, with what its words' counts add up to.

    Rows that are equal in ``keep`` and text are one, and ``copies`` is their number.  ``path`` has a
    number for each token and for the end that comes before the first; ``n_known`` tokens occur in
    the training texts, and ``weight`` is the sum of their counts' log10, with one added to each.
    """
    classes = model.classes.astype(_path_type(model))
    sent = docs.sparkSession.sparkContext.broadcast((model.place, classes, model.seen))

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        place, classes, seen = sent.value
        other, end = len(place), len(place) + 1
        weight = np.log10(seen + 1)
        made = []
        for text in texts:
            words = text.lower().split()
            ids = np.array([end, *[place.get(w, other) for w in words], end])
            at = np.flatnonzero(ids == other)
            made.append((xxhash.xxh64_digest(text), classes[ids].tobytes(), int((seen[ids[1:]] > 0).sum()), float(weight[ids[1:]].sum()),
                         [words[i - 1] for i in at.tolist()], at))
        types = (pa.binary(), pa.binary(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32()))
        names = ("text_hash", "path", "n_known", "weight", "word", "at")
        return {n: pa.array(c, t) for n, c, t in zip(names, zip(*made, strict=True), types, strict=True)}

    found = map_texts(docs, work, "text_hash binary, path binary, n_known long, weight double, word array<binary>, at array<int>", keep)
    # One row for each rare word and one for the document, at place 0 and under a word that no text can have.
    own = F.concat(F.lit(" ").cast("binary"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"), "text_hash")
    places = F.arrays_zip(F.array_append("word", own).alias("word"), F.array_append("at", F.lit(0)).alias("at"))
    of_document = lambda name: F.when(F.col("place.at") == 0, F.col(name)).alias(name)
    rows = (found.withColumn("place", F.explode(places))
            .select(*keep, "text_hash", F.col("place.word").alias("word"), F.col("place.at").alias("at"),
                    *map(of_document, ("path", "n_known", "weight"))))
    rare = F.struct("at", F.coalesce("class", F.lit(int(classes[-2]))).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    whole = (rows.join(model.counts, "word", "left").groupBy(*keep, "text_hash")
             .agg(F.count("path").cast("int").alias("copies"), F.max("path").alias("path"), F.max("n_known").alias("n_known"),
                  F.max("weight").alias("weight"), F.collect_set(F.when(F.col("at") > 0, rare)).alias("rare")))

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts the rare words where they belong."""
        for batch in batches:
            rare = batch.column("rare")
            at, of, n = (x.to_numpy(zero_copy_only=False) for x in rare.flatten().flatten())
            ends = np.cumsum(np.append(0, pc.list_value_length(rare).to_numpy(zero_copy_only=False))).tolist()
            paths, known, weights = [], batch.column("n_known").to_pylist(), batch.column("weight").to_pylist()
            for i, path in enumerate(batch.column("path").to_pylist()):
                filled, mine = np.frombuffer(path, classes.dtype).copy(), slice(ends[i], ends[i + 1])
                filled[at[mine]] = of[mine]
                paths.append(filled.tobytes())
                known[i] += int((n[mine] > 0).sum())
                weights[i] += float(np.log10(n[mine] + 1).sum())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (*keep, "copies")), pa.array(paths, pa.binary()), pa.array(known, pa.int64()), pa.array(weights, pa.float64())],
                                             names=[*keep, "copies", "path", "n_known", "weight"])

    return whole.mapInArrow(fill, whole.select(*keep, "copies", "path", "n_known", "weight").schema)


def count_steps(paths: DataFrame, model: ClassModel) -> np.ndarray:
    """How often each class follows each."""
    classes, number = len(model.sizes), _path_type(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.zeros(classes * classes, np.int64)
        for batch in batches:
            for path, copies in zip(batch.column("path").to_pylist(), batch.column("copies").to_pylist(), strict=True):
                whole = np.frombuffer(path, number).astype(np.int64)
                steps += copies * np.bincount(whole[:-1] * classes + whole[1:], minlength=classes * classes)
        found = np.flatnonzero(steps)
        yield pa.RecordBatch.from_pydict({"step": pa.array(found, pa.int64()), "n": pa.array(steps[found])})

    steps = np.zeros(classes * classes)
    rows = paths.select("path", "copies").mapInArrow(run, "step long, n long").groupBy("step").agg(F.sum("n").alias("n")).toArrow()
    steps[rows["step"].to_numpy()] = rows["n"].to_numpy()
    return steps.reshape(classes, classes)


def learn_words(docs: DataFrame, size: tuple[int, int] | None = None) -> ClassModel:
    """Counts and classes of all words of ``docs``; the model can't score before it has learned their steps."""
    ends, chars = docs.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    words, classes = size or exchange_size(chars)
    first = count_words(docs).orderBy(F.desc("n"), "word").limit(words).toArrow().to_pydict()
    place = {word: i for i, word in enumerate(first["word"])}
    bigrams = count_bigrams(docs, place)
    of = exchange_classes(bigrams, classes)
    end = int(of[-2])  # no word is left in the class of all others

    start = docs.sparkSession.createDataFrame(
        [(bytearray(w), n, int(c)) for w, n, c in zip(first["word"], first["n"], of, strict=False)], "word binary, n long, class int")
    counts = materialize(join_classes(docs, place, of, bigrams).union(start))
    tokens, kinds = np.zeros(end + 1), np.zeros(end + 1)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        tokens[row["class"]], kinds[row["class"]] = row["n"], row["kinds"]
    total, never = int(tokens.sum()) + ends, int(kinds[:end].argmax())
    sizes = tokens + kinds
    sizes[never] += 1
    sizes[end] = ends + 1

    head = counts.where(F.col("n") * HEAD_SHARE >= total).toArrow().to_pydict()
    return ClassModel(counts, total, int(kinds.sum()) + bool(ends), {word: i for i, word in enumerate(head["word"])},
                      np.array([*head["class"], never, end]), np.array([*head["n"], 0, ends], np.float64), sizes, np.zeros((end + 1, end + 1)))


def learn_steps(paths: DataFrame, model: ClassModel) -> ClassModel:
    """The model with the chances of a class after another, from the paths of its training texts."""
    steps = count_steps(paths, model) + 0.1
    return replace(model, follows=np.log10(steps / steps.sum(axis=1, keepdims=True)))


def train_classes(docs: DataFrame, size: tuple[int, int] | None = None) -> ClassModel:
    """Learns from all texts of ``docs``; a null text is an empty one, which is only its end.

    ``size`` sets how many words the exchange moves and between how many classes, instead of :func:`exchange_size`.
    """
    model = learn_words(docs, size)
    return learn_steps(class_paths(docs, model), model)


def score_paths(paths: DataFrame, model: ClassModel) -> DataFrame:
    """What :func:`score_texts` gives, from :func:`class_paths`."""
    step, number = model.follows - np.log10(np.maximum(model.sizes, 1)), _path_type(model)
    each = float(np.log10(model.tokens + model.kinds + 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, scores = [], []
            for path in batch.column("path").to_pylist():
                whole = np.frombuffer(path, number)
                tokens.append(len(whole) - 1)
                scores.append(float(step[whole[:-1], whole[1:]].sum()))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "copies", "n_known", "weight"]).columns, pa.array(tokens, pa.int64()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "copies", "n_known", "weight", "n_tokens", "steps"])

    kept = paths.select("doc_id", "copies", "n_known", "weight", "path")
    return (kept.mapInArrow(run, kept.drop("path").schema.add("n_tokens", "long").add("steps", "double"))
            .select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
            .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                    (F.col("weight") - F.col("n_tokens") * each).alias("base_score"), (F.col("weight") + F.col("steps")).alias("score")))


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Each document's log10 probability: ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    ``score`` is the class model's.  ``base_score`` is that of single words with one added to
    each count, to compare with.  ``n_known`` tokens occur in the training texts.  A null text
    counts as empty, and an empty one is only its end.  Repeated rows each have a result.
    """
    return score_paths(class_paths(docs, model), model)


def score_held_out(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores all documents with a model of those that are not held out.

    The paths of all texts are stored once, for the steps between classes and for the scores.
    """
    model = learn_words(docs.where(~held_out))
    rows = docs.select("doc_id", "text", (~held_out).alias("learned"))
    paths = materialize(class_paths(rows, model, ("doc_id", "learned")))
    return score_paths(paths, learn_steps(paths.where("learned"), model))


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under the corpus; a seventh of the documents is never learned from.

    10 to the power of ``-score / n_tokens`` is a document's perplexity.
    """
    held_out = in_fold(F.col("doc_id"), 7, 2)
    scored = score_held_out(read_table(spark, folder, "documents"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
