"""Learn to translate short labels from a table of translated phrases.

Words that occur together are linked in every phrase. The links tell which
parts of a phrase translate each other (phrases), how the parts are arranged
(patterns such as 'norte de _' for 'Northern _'), and how endings of names
change ('-iano' to '-ian'). Spark counts all of these over the corpus; the most
frequent ones are the model. It joins known parts in new ways and carries
names over that no phrase holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import UNKNOWN
from marquee.plans.labels import distinct_labels
from marquee.session import materialize

SLOTS = ("\x01", "\x02")  # stand for the open places of a pattern
LONGEST = 8  # words of a pattern or phrase
ENDING = 6  # letters that tell how a name's ending changes
COMMA = r"\s*,\s*"


def translated_items(phrases: DataFrame, source: str, target: str) -> DataFrame:
    """Distinct (source, target) texts; lists of equal length count item by item. Blank and null texts go."""
    rows = phrases.select(F.lower(F.trim(source)).alias("source"), F.trim(target).alias("target"))
    a, b = F.split("source", COMMA), F.split("target", COMMA)
    items = F.when(F.size(a) == F.size(b), F.arrays_zip(a.alias("source"), b.alias("target"))) \
        .otherwise(F.array(F.struct("source", "target")))
    return rows.where("source <> '' and target <> ''").select(F.inline(items)).where("source <> '' and target <> ''").distinct()


def word_links(items: DataFrame) -> DataFrame:
    """``items`` with ``links``: for each of their word pairs the share of texts with either word that hold both."""
    words = lambda c: F.explode(F.array_distinct(F.split(c, r"\s+")))
    pairs = items.select("source", "target", words("source").alias("s")).select("*", words("target").alias("t"))
    n_s = items.select(words("source").alias("s")).groupBy("s").agg(F.count("*").alias("n_s"))
    n_t = items.select(words("target").alias("t")).groupBy("t").agg(F.count("*").alias("n_t"))
    together = pairs.groupBy("s", "t").agg(F.count("*").alias("n")).join(n_s, "s").join(n_t, "t")
    scores = together.select("s", "t", (2 * F.col("n") / (F.col("n_s") + F.col("n_t"))).alias("score"))
    return pairs.join(scores, ["s", "t"]).groupBy("source", "target").agg(F.collect_list(F.struct("s", "t", "score")).alias("links"))


def align(source: list[str], target: list[str], scores: dict[tuple[str, str], float]) -> dict[int, int]:
    """Link words one to one, the pairs that fit best first. Names that are spelled alike fit better."""
    def fit(i: int, j: int) -> float:
        alike = len(commonprefix([source[i], target[j].lower()])) / max(len(source[i]), len(target[j]))
        return scores.get((source[i], target[j]), 0) + alike

    ranked = sorted((-fit(i, j), abs(i - j), i, j) for i in range(len(source)) for j in range(len(target)))
    links, used = {}, set()
    for fits, _, i, j in ranked:
        if fits < -0.1 and i not in links and j not in used:
            links[i] = j
            used.add(j)
    return links


def rules(source: list[str], target: list[str], links: dict[int, int]) -> Iterator[tuple[str, str, str]]:
    """(kind, source, target) of every phrase, pattern and ending that a linked pair of texts shows."""
    back = {j: i for i, j in links.items()}
    parts = []
    for i in range(len(source)):
        for end in range(i + 1, min(len(source), i + LONGEST) + 1):
            there = [links[k] for k in range(i, end) if k in links]
            if there and all(i <= back.get(j, i) < end for j in range(min(there), max(there) + 1)):
                low, high = min(there), max(there) + 1
                if end - i < len(source):
                    yield "phrase", " ".join(source[i:end]), " ".join(target[low:high])
                if i in links and end - 1 in links:
                    parts.append((i, end, low, high))
    yield "phrase", " ".join(source), " ".join(target)
    if len(source) <= LONGEST:
        for chosen in [(part,) for part in parts] + [(p, q) for p, q in combinations(parts, 2) if p[1] < q[0]]:
            if sum(part[1] - part[0] for part in chosen) < len(source):
                yield "pattern", _open(source, [part[:2] for part in chosen]), _open(target, [part[2:] for part in chosen])
    for i, j in links.items():
        word, other = source[i], target[j]
        same = len(commonprefix([word, other.lower()]))
        if same >= 3:
            change = f"{len(word) - same} {int(other[0].isupper())} {other[same:]}"
            for size in range(len(word) - same, min(ENDING, len(word)) + 1):
                yield "ending", word[len(word) - size:], change


def _open(words: list[str], places: list[tuple[int, int]]) -> str:
    """The text with a slot in each place."""
    words = list(words)
    for slot, (low, high) in sorted(zip(SLOTS, places), key=lambda x: -x[1][0]):
        words[low:high] = [slot]
    return " ".join(words)


@dataclass
class Translator:
    phrases: dict[str, str]
    patterns: dict[str, tuple[int, str]]
    endings: dict[str, str]

    def translate(self, label: str) -> str:
        """The label in the other language, each item of a list by itself. What the model can't tell stays."""
        return ", ".join(self._words(item.split()) for item in re.split(COMMA, label.strip()))

    def _words(self, words: list[str]) -> str:
        out = []
        while words:
            # Texts longer than any pattern are translated by their longest known beginnings.
            whole = self._whole(words)
            size = len(words)
            while whole is None and size > 1:
                size = min(size - 1, LONGEST)
                whole = self.phrases.get(" ".join(words[:size]).lower())
            out.append(self._name(words[0]) if whole is None else whole)
            words = words[size:]
        return " ".join(out)

    def _whole(self, words: list[str]) -> str | None:
        lower = [word.lower() for word in words]
        known = self.phrases.get(" ".join(lower))
        if known is not None or not 1 < len(words) <= LONGEST:
            return known
        spans = list(combinations(range(len(words) + 1), 2))
        choices = [(span,) for span in spans] + [(p, q) for p, q in combinations(spans, 2) if p[1] < q[0]]
        found = []
        for places in choices:
            pattern = self.patterns.get(_open(lower, places))
            if pattern:
                found.append((-sum(high - low for low, high in places), pattern, places))
        if not found:
            return None
        _, (_, arranged), places = max(found)  # most words of its own, then most frequent
        filled = {slot: self._words(words[low:high]) for slot, (low, high) in zip(SLOTS, places)}
        return " ".join(filled.get(word, word) for word in arranged.split(" "))

    def _name(self, word: str) -> str:
        for size in range(min(ENDING, len(word)), 0, -1):
            change = self.endings.get(word[len(word) - size:].lower())
            if change:
                cut, upper, end = change.split(" ")
                changed = word[:len(word) - int(cut)] + end
                return changed[:1].upper() + changed[1:] if upper == "1" else changed
        return word


def fit_translator(phrases: DataFrame, source: str = "label", target: str = "english", sample: int = 200_000,
                   max_rules: int = 200_000) -> Translator:
    """Learn from about ``sample`` rows of ``phrases`` at most; the ``max_rules`` most frequent rules are kept.

    A pattern must occur in two different texts and an ending in three. Of
    several translations the most frequent holds. An empty table gives a model
    that leaves every label as it is.
    """
    share = int(min(1, sample / max(1, phrases.count())) * 1_000_000)
    chosen = phrases.where(F.pmod(F.xxhash64(source, target), F.lit(1_000_000)) < share)
    items = materialize(translated_items(chosen, source, target))

    def shown(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for a, b, links in frame.itertuples(index=False):
                a, b = a.split(), b.split()
                scores = {(link["s"], link["t"]): link["score"] for link in links}
                found += set(rules(a, b, align(a, b, scores)))
            yield pd.DataFrame(found, columns=["kind", "source", "target"])

    counts = word_links(items).mapInPandas(shown, "kind string, source string, target string") \
        .groupBy("kind", "source", "target").agg(F.count("*").alias("n"))
    best = counts.groupBy("kind", "source").agg(F.max(F.struct("n", "target")).alias("best")).select("kind", "source", "best.*")
    enough = "n >= case kind when 'pattern' then 2 when 'ending' then 3 else 1 end"
    model = Translator({}, {}, {})
    for kind, text, n, other in best.where(enough).orderBy(F.desc("n"), "kind", "source").limit(max_rules).collect():
        if kind == "pattern":
            model.patterns[text] = (n, other)
        else:
            (model.phrases if kind == "phrase" else model.endings)[text] = other
    return model


def machine_translated_labels(titles: DataFrame, phrases: DataFrame) -> DataFrame:
    """(kind, label, translation): distinct country and language labels of ``titles`` in English.

    ``phrases`` (label, english) is what the translation is learned from. Missing labels read 'Unknown'.
    """
    shared = titles.sparkSession.sparkContext.broadcast(fit_translator(phrases))

    @F.pandas_udf("string")
    def english(labels: pd.Series) -> pd.Series:
        return labels.map(shared.value.translate)

    return distinct_labels(titles).select("kind", "label", F.when(F.col("label") == UNKNOWN, "Unknown").otherwise(english("label")).alias("translation"))
