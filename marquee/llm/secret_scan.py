"""Find secrets in texts by patterns and by a small convolutional network.

The patterns find secrets of known forms. Every other candidate, a long run of
the characters that keys are made of, is judged by a character convolutional
network that sees it in its surroundings. The network learns from findings
labelled by the patterns, also without the keyword that gave them away, so
that it knows secrets of other forms by their characters. Its threshold is set
on findings kept out of training, so that it reaches a stated recall there.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.packing import arrow_schema

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = ("password", "passwd", "secret", "token", "api")  # one of them stands in every match of ASSIGN
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
OUTSIDE = re.compile(r"[^A-Za-z0-9+/_.=-]")  # no part of a candidate
KINDS = ("assign", "access", "hex", "model")
SWITCH = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")  # frequent in keys, rare in words and names

BEFORE, AFTER, LENGTH = 16, 8, 64  # characters before and after a candidate, and in all, that the network sees at once
STEP = 32  # characters between the views of a long candidate
CODES = 98  # printable ASCII, padding and everything else
KERNEL, FILTERS = 5, 24
# Which sort of character a code stands for: lower case, upper case, digit, other; those inside a candidate apart.
SORTS = np.kron(np.eye(2), np.array([[c.islower(), c.isupper(), c.isdigit(), not c.isalnum()] for c in [" ", *map(chr, range(32, 127)), " ", " "]]))


def known_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret of a known form, in characters, by start and kind."""
    spans = []
    lowered = text.lower()
    if any(name in lowered for name in NAMES):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def candidates(text: str) -> list[tuple[int, int]]:
    return [m.span() for m in CANDIDATE.finditer(text)]


def key_like(text: str) -> bool:
    """Whether letters, digits and cases alternate as often as in a random key."""
    return 6 * len(SWITCH.findall(text)) >= len(text)


def places(start: int, end: int) -> list[int]:
    """Where the views of a candidate begin; together they show all of it and the text on both sides."""
    first = start - BEFORE
    last = max(first, end + AFTER - LENGTH)
    return [*range(first, last, STEP), last]


def view(text: str, start: int, end: int, place: int) -> np.ndarray:
    """Codes of the characters from ``place`` on; those inside the candidate have their own range."""
    out = np.zeros(LENGTH, np.uint8)
    low = max(0, place)
    codes = np.array([ord(c) - 31 if " " <= c <= "~" else 97 for c in text[low:place + LENGTH]], np.uint8)
    out[low - place:low - place + len(codes)] = codes
    out[max(0, start - place):end - place] += CODES
    return out


@dataclass
class Network:
    """Convolution over characters, largest value of each filter, and a weighted sum."""

    kernel: np.ndarray  # by place in the kernel, character code and filter
    shift: np.ndarray
    weights: np.ndarray
    bias: float = 0.0
    threshold: float = 1.0

    def activations(self, views: np.ndarray) -> np.ndarray:
        width = LENGTH - KERNEL + 1
        return sum(self.kernel[k][views[:, k:k + width]] for k in range(KERNEL)) + self.shift

    def scores(self, views: np.ndarray) -> np.ndarray:
        """The calibrated chance that each view shows a secret."""
        parts = [np.maximum(self.activations(views[k:k + 1024]).max(axis=1), 0) @ self.weights for k in range(0, len(views), 1024)]
        return 1 / (1 + np.exp(-np.clip(np.concatenate([np.zeros(0), *parts]) + self.bias, -30, 30)))


def examples(text: str, secret: bool) -> list[tuple[str, np.ndarray]]:
    """(finding, view) of the secrets of known forms in a text, or of the candidates that are none.

    Each is shown without its keyword, and also as the end of a longer
    candidate, like a token that closes an address. Candidates that look like
    keys but have no known form may be secrets, so they are neither.
    """
    known = known_spans(text)
    if secret:
        shown = [(start, ASSIGN.match(text, start).start(2) if kind == "assign" else start, end) for start, end, kind in known]
    else:
        shown = [(a, a, b) for a, b in candidates(text) if not any(a - STEP < end and b > start for start, end, _ in known)
                 and not any(key_like(text[max(a, at):min(b, at + LENGTH)]) for at in places(a, b))]
    found = []
    for start, value, end in shown:
        before = text[max(0, start - STEP):start]
        whole, high = before + text[value:end + LENGTH], len(before) + end - value
        joined = OUTSIDE.sub("/", before) + whole[len(before):]
        found += [(text[value:end], view(part, low, high, at)) for part, low in ((whole, len(before)), (joined, 0)) for at in places(low, high)
                  if min(high, at + LENGTH) - max(len(before), at) >= 12]
    return found


def fit(views: np.ndarray, labels: np.ndarray, held: np.ndarray, recall: float = 0.98, epochs: int = 12, seed: int = 7) -> Network | None:
    """Train on the findings that aren't ``held`` out, and set the threshold on those that are.

    Of the thresholds that find the share ``recall`` of the held out secrets,
    it is the lowest of those with the fewest false findings, and 0.5 at
    least unless the share needs less. None if either class has fewer than 8
    views to learn from.
    """
    if min(labels[~held].sum(), (~labels[~held]).sum()) < 8:
        return None
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(labels))
    views, labels, held = views[order], labels[order].astype(float), held[order]
    # What holds for a sort of characters is learned once for all of them, also for those that no known secret has.
    own, shared = draw.normal(0, 0.1, (KERNEL, 2 * CODES, FILTERS)), np.zeros((KERNEL, SORTS.shape[1], FILTERS))
    net = Network(own, np.zeros(FILTERS), draw.normal(0, 0.3, FILTERS))
    train, truth = views[~held], labels[~held]
    weight = np.where(truth == 1, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    values = [own, shared, net.shift, net.weights, np.zeros(1)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs):
        for part in np.array_split(draw.permutation(len(train)), -(-len(train) // 128)):
            x, step = train[part], step + 1
            net.kernel = own + SORTS @ shared
            active = net.activations(x)
            at = active.argmax(axis=1)
            top = np.maximum(np.take_along_axis(active, at[:, None], 1)[:, 0], 0)
            error = (1 / (1 + np.exp(-np.clip(top @ net.weights + values[-1][0], -30, 30))) - truth[part]) * weight[part] / len(part)
            back = error[:, None] * net.weights * (top > 0)
            kernel = np.zeros_like(net.kernel)
            for k in range(KERNEL):
                np.add.at(kernel[k], (np.take_along_axis(x, at + k, 1), np.arange(FILTERS)), back)
            for value, slope, mean, square in zip(values, (kernel, SORTS.T @ kernel, back.sum(0), top.T @ error, error.sum(keepdims=True)), means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    net.kernel = own + SORTS @ shared
    net.bias = float(values[-1][0])
    _calibrate(net, views[held], labels[held])
    scores, secret = net.scores(views[held]), labels[held] == 1
    highest = np.sort(scores[secret])[int((1 - recall) * secret.sum())] if secret.any() else 1.0
    below = scores[~secret & (scores < highest)]
    net.threshold = float(max(min(0.5, highest), np.nextafter(below.max(initial=0), 1)))
    return net


def _calibrate(net: Network, views: np.ndarray, labels: np.ndarray) -> None:
    """Scale the network's sums so that its scores are chances, by logistic regression on kept out findings."""
    sums = np.log(p := np.clip(net.scores(views), 1e-9, 1 - 1e-9)) - np.log(1 - p)
    # Smoothed labels keep the scale finite where the classes part cleanly.
    n = labels.sum()
    truth = np.where(labels == 1, (n + 1) / (n + 2), 1 / (len(labels) - n + 2))
    scale, shift = 1.0, 0.0
    for _ in range(2000):
        error = 1 / (1 + np.exp(-(scale * sums + shift))) - truth
        scale, shift = scale - 0.02 * (error * sums).mean(), shift - 0.02 * error.mean()
    net.weights, net.bias = net.weights * max(scale, 1e-3), net.bias * max(scale, 1e-3) + shift


def labelled_findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 40_000,
                      per_class: int = 3_000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Views of findings, whether each is a secret as ``examples`` tells, and whether it is held out from training.

    A quarter of the different findings is held out, each with all its views.

    Secrets come from all documents, as they may be rare; candidates that are
    none come from a sample of about ``sample_docs`` documents. At most
    ``per_class`` of each label come back, chosen by hash.
    """
    share = int(min(1, sample_docs / max(1, docs.count())) * 1_000_000)
    columns = "rank binary, view binary, secret boolean, held boolean"
    schema = arrow_schema(columns)

    def chosen(rows: DataFrame, secret: bool) -> DataFrame:
        def label(batches):
            # A task passes on no more than can be chosen of its own.
            kept = {}
            for batch in batches:
                for text in batch["text"].to_pylist():
                    for finding, seen in examples(text, secret):
                        kept[blake2b(seen, digest_size=16).digest()] = seen.tobytes(), crc32(finding.encode()) % 4 == 0
                    if len(kept) > 4 * per_class:
                        kept = dict(sorted(kept.items())[:per_class])
            yield pa.RecordBatch.from_pylist([{"rank": rank, "view": seen, "secret": secret, "held": held} for rank, (seen, held) in sorted(kept.items())[:per_class]], schema)

        texts = rows.select(F.col(text_col).cast("string").alias("text")).where("text is not null")
        return texts.mapInArrow(label, columns).distinct().orderBy("rank").limit(per_class)

    sampled = docs.where(F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.col(text_col).cast("string"), F.lit(2)), F.lit(1_000_000)) < share)
    got = chosen(docs, True).unionByName(chosen(sampled, False)).collect()
    got.sort(key=lambda row: bytes(row.view))
    views = np.frombuffer(b"".join(bytes(row.view) for row in got), np.uint8).reshape(-1, LENGTH)
    return views, np.array([row.secret for row in got], bool), np.array([row.held for row in got], bool)


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", recall: float = 0.98) -> Network | None:
    return fit(*labelled_findings(docs, id_col, text_col), recall=recall)


def all_spans(texts: list[str], net: Network | None) -> list[list[tuple[int, int, str]]]:
    """The spans of known forms in each text, and those that the network adds where none of them lies."""
    spans = [known_spans(text) for text in texts]
    if net is None:
        return spans
    asked = [(k, a, b) for k, text in enumerate(texts) for a, b in candidates(text)
             if not any(a < end and b > start for start, end, _ in spans[k])]
    highest = np.zeros(len(asked))
    views = ((n, view(texts[k], a, b, at)) for n, (k, a, b) in enumerate(asked) for at in places(a, b))
    while part := list(islice(views, 4096)):
        owners, seen = zip(*part, strict=True)
        np.maximum.at(highest, list(owners), net.scores(np.stack(seen)))
    for (k, a, b), score in zip(asked, highest, strict=True):
        if score >= net.threshold:
            spans[k].append((a, b, "model"))
    return [sorted(own, key=lambda span: (span[0], KINDS.index(span[2]))) for own in spans]


def scan(docs: DataFrame, net: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per row; spans: (kind, start, end) in characters, end exclusive. A null text has none."""
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = f"id {id_type}, spans array<struct<kind: string, start: int, end: int>>"
    schema = arrow_schema(columns)

    def scanned(batches):
        for batch in batches:
            spans = [[{"kind": kind, "start": a, "end": b} for a, b, kind in own]
                     for own in all_spans([text or "" for text in batch["text"].to_pylist()], net)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, schema.field("spans").type)], schema=schema)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(scanned, columns)


def redact(docs: DataFrame, net: Network | None, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret in ``text_col`` replaced by ``mark``; null texts stay null."""

    def cleaned(text: str, spans: list[tuple[int, int, str]]) -> str:
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def redacted(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = batch.column(at).to_pylist()
            spans = all_spans([text or "" for text in texts], net)
            new = [text if text is None else cleaned(text, own) for text, own in zip(texts, spans, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    return docs.mapInArrow(redacted, docs.schema)
