"""Quality rules as a cascade: the rule that rejects most for its cost goes first.

A document is dropped by the first rule that it breaks, so the others need not look at it.  Which
order is cheapest depends on the corpus and the machines.  All rules therefore first judge a
sample, on the executors, where their times and verdicts are noted.  Then the rule with the most
rejections per second comes first, next the best one for what that leaves, and so on.  The order
changes only the time taken: a document stays if it breaks no rule.

Two rules come before the cascade, since their counts are reported for every document: too few
words, and too many words inside repeated passages.
"""

from __future__ import annotations

import re
import time
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from adcredit.llm.text import keep_texts, map_texts, read_table, utf8_groups

LEAST_WORDS = 10
#: Words in passages that the text repeats, in percent of all words, and the length of such a passage.
MOST_REPEATED = 20
PASSAGE_WORDS = 5

#: About how many texts the order of the rules is chosen on.
SAMPLE_TEXTS = 2000

SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\r\x0b\x0c"
_FOLLOWING = bytes(range(0x80, 0xC0))  # all bytes of a UTF-8 character but its first
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class Page:
    """A text in UTF-8 with what several rules look at; words are runs without ASCII white space."""

    text: bytes

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The lines that hold a word."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.translate(None, _SPACE + _FOLLOWING))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        return repeated_words(self.words, PASSAGE_WORDS)


def repeated_words(words: Sequence[bytes], size: int) -> int:
    """Words that lie in a passage of ``size`` words which occurs twice or more, its first place included."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    passages = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # Numbers for passages of one word give those for two, and so on up to the size.
    length = 1
    while length < size:
        more = min(length, size - length)
        joined = passages[:-more] * (int(passages.max()) + 1) + passages[more:]
        passages = np.unique(joined, return_inverse=True)[1]
        length += more
    often = np.bincount(passages)[passages] > 1
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[i:i + len(often)] |= often
    return int(covered.sum())


def _few_letters(page: Page) -> bool:
    """Over 30% of the words have no letter."""
    return 10 * sum(not _LETTER.search(w.decode()) for w in page.words) > 3 * len(page.words)


def _shouted(page: Page) -> bool:
    """Over 40% of the letters are capitals."""
    text = page.text.decode()
    return 10 * sum(map(str.isupper, text)) > 4 * sum(map(str.isalpha, text))


def _one_word(page: Page) -> bool:
    """One word makes up over 30% of all."""
    return 10 * max(Counter(page.words).values(), default=0) > 3 * len(page.words)


#: Name and test of each rule; a test is true for a text that breaks the rule.  Most are limits in common use for web text.
RULES: dict[str, Callable[[Page], bool]] = {
    "symbols": lambda p: 10 * p.n_symbols > len(p.words),
    "word length": lambda p: not 3 * len(p.words) <= p.word_chars <= 10 * len(p.words),
    "letters": _few_letters,
    "capitals": _shouted,
    "calls": lambda p: 2 * sum(w.endswith((b"!", b"?")) for w in p.words) > len(p.words),
    "bullets": lambda p: 10 * sum(line.lstrip().startswith((b"-", b"*", "•".encode())) for line in p.lines) > 9 * len(p.lines),
    "cut lines": lambda p: 10 * sum(line.rstrip().endswith((b"...", "…".encode())) for line in p.lines) > 3 * len(p.lines),
    "repeated lines": lambda p: 10 * p.n_dup_lines > 4 * len(p.lines),
    "one word": _one_word,
    "compression": lambda p: 5 * len(zlib.compress(p.text, 1)) < len(p.text),
}


def base_fails(page: Page) -> bool:
    """Too few words, or too many of them in repeated passages."""
    return len(page.words) < LEAST_WORDS or 100 * page.n_repeat_words > MOST_REPEATED * len(page.words)


def best_order(names: Sequence[str], broken: np.ndarray, seconds: np.ndarray) -> list[str]:
    """The rules in order of rejections per second among the texts that the rules before leave.

    ``broken`` and ``seconds`` have a row for each text and a column for each rule.  Rules that
    reject nothing more come last, the cheapest first.
    """
    order, left, open_ = [], list(range(len(names))), np.ones(len(broken), bool)
    while left:
        rejects, cost = broken[open_][:, left].sum(axis=0), seconds[open_][:, left].sum(axis=0) + 1e-9
        best = left[int(np.lexsort((cost, -rejects / cost))[0])]
        order.append(names[best])
        open_ &= ~broken[:, best]
        left.remove(best)
    return order


def plan_cascade(docs: DataFrame, rules: dict[str, Callable[[Page], bool]] = RULES, sample: int = SAMPLE_TEXTS) -> list[str]:
    """Names of the rules in the order that is cheapest on a sample of about ``sample`` texts."""
    names = list(rules)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            broken, seconds = [], []
            for _, texts in utf8_groups(batch):
                for page in map(Page, texts):
                    if base_fails(page):  # such a text never gets to the cascade
                        continue
                    times = [time.perf_counter()]
                    broken.append([])
                    for name in names:
                        broken[-1].append(bool(rules[name](page)))
                        times.append(time.perf_counter())
                    seconds.append(np.diff(times).tolist())
            yield pa.RecordBatch.from_arrays([pa.array(broken, pa.list_(pa.bool_())), pa.array(seconds, pa.list_(pa.float64()))], names=["broken", "seconds"])

    share = min(1.0, sample / max(1, docs.count()))
    rows = docs.select("text").sample(share, seed=1).mapInArrow(run, "broken array<boolean>, seconds array<double>").toArrow()
    as_table = lambda name, kind: np.array(rows[name].to_pylist(), kind).reshape(len(rows), len(names))
    return best_order(names, as_table("broken", bool), as_table("seconds", float))


def first_broken(page: Page, rules: dict[str, Callable[[Page], bool]], order: Sequence[str]) -> str | None:
    """The first rule in ``order`` that the text breaks; the rest aren't tried."""
    return next((name for name in order if rules[name](page)), None)


def judge_texts(docs: DataFrame, rules: dict[str, Callable[[Page], bool]] = RULES, order: Sequence[str] | None = None) -> DataFrame:
    """What each document counts and whether it stays, with its ``doc_id``.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines equal
    to an earlier one) and ``n_repeat_words`` are of the whole text.  ``base_failed`` documents go
    without a look at the cascade; of the others those stay (``kept``) that break no rule.
    ``broken`` names the first broken one in ``order``, by default that of :func:`plan_cascade`.
    A null text has no words.  Repeated rows each have a result.
    """
    order = plan_cascade(docs, rules) if order is None else list(order)

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        rows = []
        for page in map(Page, texts):
            failed = base_fails(page)
            broken = None if failed else first_broken(page, rules, order)
            rows.append((len(page.words), page.word_chars, page.n_symbols, page.n_dup_lines, page.n_repeat_words, failed, not failed and broken is None, broken))
        types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
        return {n: pa.array(c, t) for n, c, t in zip(names, zip(*rows, strict=True), types, strict=True)}

    return map_texts(docs, work, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, broken string")


def keep_clean(docs: DataFrame, rules: dict[str, Callable[[Page], bool]] = RULES) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    order = plan_cascade(docs, rules)
    return keep_texts(docs, lambda texts: pa.array([not base_fails(p) and first_broken(p, rules, order) is None for p in map(Page, texts)], pa.bool_()))


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are too short, repetitive or ill-formed for a training corpus, with the counts behind it."""
    return judge_texts(read_table(spark, folder, "documents")).drop("broken")
