"""Personal data in texts: fixed patterns, and a skip-chain conditional random field that finds what they miss."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text_batches import by_bytes, whole_text
from .word_hashes import mix

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
PLAIN = len(KINDS)  # the label of everything else

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(c) for c in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all e-mail and IP addresses, card and phone numbers, kind by kind, in characters.

    All patterns are read in one direction without going back, so long runs of digits or marks take linear time.
    """
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        name, domain = len(before) - len(before.rstrip(LOCAL)), DOMAIN.match(text, at)
        done = at + 1
        if name and domain:
            done = domain.end()
            found.append((0, at - name, done))
        at = text.find("@", done)
    for match in DOTTED.finditer(text):
        parts, start = match[0].split("."), match.start()
        for i in range(0, len(parts) - 3, 4):
            end = start + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts[i : i + 4]):
                found.append((1, start, end))
            start = end + 1
    for match in DIGIT_GROUPS.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := NOT_DIGIT.sub("", match[0])) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


# --- tokens that may be personal data -----------------------------------------------------------------------------

TELLING = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
EDGE = "\"'`.,;:!?()[]{}<>"
#: What stands before a value and says what it is.
HINTS = tuple(
    re.compile(rf"(?:{words})\W*$", re.IGNORECASE)
    for words in ("pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?", "e-?mail|contact|login|user(?:name)?", "phone|tel|call|fax|mobile", "card|visa|iban|account", "ip|host|server|address", "version|v|no|nr|page|chapter", r"pass(?:word|wd|phrase)?[\"']?\s*[:=]|pwd[\"']?\s*[:=]")
)
#: A word without digits after one that announces a secret. Lengths are bounded, so the search takes linear time.
ANNOUNCED = re.compile(r"(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|secret|token|key|credentials?)\W{1,8}+(?:is\s)?([^\W0-9][^\s0-9@]{0,63}+)(?!\S)", re.IGNORECASE)
NAME = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z._%+-]++(?![0-9@])")
#: Names of addresses that are ordinary words and name nobody (most are from RFC 2142).
ROLES = frozenset("abuse admin administrator billing contact editor editorial enquiries events feedback hello help hostmaster inquiries legal letters mailbox marketing media member members office orders postmaster press privacy registration reservations sales security service services subscribe support unsubscribe webmaster".split())
ACCESS_KEY = re.compile(r"[A-Z]{4}[A-Z0-9]{16}")
CLASSES = tuple(re.compile(p) for p in ("[0-9]+", "[0-9 .()+-]+", "[0-9a-f]{12,}", "[0-9A-Z]{12,}", "[0-9a-z]+", "[0-9A-Za-z+/=_-]{12,}", r"[0-9]+(?:\.[0-9]+){3}", r"[^@]+@[^@]+"))
N_FEATURES = 1 + 7 + 6 + len(CLASSES) + len(HINTS)


def telling_words(text: str, spans: list[Span]) -> list[int]:
    """Where words without digits start that may be personal: those announced as secrets, and names of the text's addresses."""
    found = {match.start(1) for match in ANNOUNCED.finditer(text)}
    names = {text[start:end].partition("@")[0].strip(".").lower() for kind, start, end in spans if kind == 0} - ROLES
    if names:
        found |= {match.start() for match in NAME.finditer(text) if match[0].strip(".").lower() in names}
    return sorted(found)


@dataclass
class Tokens:
    """The nodes of the field, of many texts: tokens with a digit or an @, and `telling_words`. All other words count as plain."""

    owner: list[int] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)
    features: list[list[int]] = field(default_factory=list)
    linked: list[bool] = field(default_factory=list)  # with the node before: nothing but spaces and marks between
    group: list[int] = field(default_factory=list)  # one for each text and like tokens
    known: list[int] = field(default_factory=list)  # the kind that a pattern gives, else -1
    seeds: list[bool] = field(default_factory=list)  # named as a secret where they stand
    groups: dict[tuple, int] = field(default_factory=dict)

    def add(self, owner: int, text: str, spans: list[Span]) -> None:
        spans, at = sorted(spans, key=lambda s: s[1:]), 0
        last = None
        match, words = TELLING.search(text), telling_words(text, spans)[::-1]
        while match or words:
            if words and (not match or words[-1] < match.start()):
                start = found = words.pop()
                if start < (last or 0):
                    continue
            else:
                start = found = match.start()
                floor = last or 0
                while start > floor and not text[start - 1].isspace():
                    start -= 1
            space = SPACE.search(text, found + 1)
            stop = end = space.start() if space else len(text)
            mark = text.find("=", start, found)
            if mark >= 0:
                start = mark + 1
            while start < end and text[start] in EDGE:
                start += 1
            while end > start and text[end - 1] in EDGE:
                end -= 1
            value = text[start:end]
            while at < len(spans) and spans[at][2] <= start:
                at += 1
            inside = [s[0] for s in spans[at : at + 4] if s[1] < end and s[2] > start]
            hints = [bool(h.search(text, max(0, start - 24), start)) for h in HINTS]
            digits = sum(map(value.count, "0123456789"))
            shape = [bool(c.fullmatch(value)) for c in CLASSES] if len(value) < 200 else [False] * len(CLASSES)
            buckets = [1 + sum(digits > n for n in (0, 2, 4, 6, 9, 15)), 8 + sum(len(value) > n for n in (4, 8, 15, 23, 64))]
            self.features.append([0, *buckets, *(14 + i for i, has in enumerate(shape + hints) if has)])
            self.linked.append(last is not None and not text[last:start].strip(" \"'()=-.,"))
            stem = re.sub(r"[\W_]+", "", value.partition("@")[0]).lower()
            stem = stem[-7:] if len(stem) > 7 and stem.isdigit() else stem
            key = (owner, stem) if len(stem) > 4 else (owner, stem, start)  # short ones are like many
            self.group.append(self.groups.setdefault(key, len(self.groups)))
            self.owner.append(owner)
            self.spans.append((start, end))
            self.known.append(inside[0] if inside else -1)
            self.seeds.append(bool(len(value) > 7 and (hints[-1] or digits and hints[0]) or ACCESS_KEY.fullmatch(value) and digits))
            last = stop
            if match and match.start() < stop:
                match = TELLING.search(text, stop)


# --- the field -------------------------------------------------------------------------------------------------------


@dataclass
class Field:
    """Weights: of a token's features, of the labels of neighbours, and of those of like tokens anywhere in the text."""

    features: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _matrix(features: list[list[int]]) -> np.ndarray:
    out = np.zeros((len(features), N_FEATURES), np.float32)
    for row, own in zip(out, features, strict=True):
        row[own] = 1
    return out


def _others_mean(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each row the mean over the other rows of its group; zeros if there are none."""
    sums = np.zeros((group.max() + 1, values.shape[1]))
    np.add.at(sums, group, values)
    sizes = np.bincount(group)[group][:, None]
    return (sums[group] - values) / np.maximum(sizes - 1, 1) * (sizes > 1)


def spread_labels(labels: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Labels in which a plain token has the kind of its like ones, if they have any: what the field is to learn."""
    kinds = np.full(group.max() + 1, PLAIN)
    np.minimum.at(kinds, group, labels)
    return np.where(labels == PLAIN, kinds[group], labels)


def surroundings(labels: np.ndarray, linked: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token the labels before and after it (one column each, zeros without a neighbour) and the mean of its like ones'."""
    truth = np.eye(PLAIN + 1)[labels]
    before, after = np.zeros_like(truth), np.zeros_like(truth)
    before[1:] = truth[:-1] * linked[1:, None]
    after[:-1] = truth[1:] * linked[1:, None]
    return before, after, _others_mean(truth, group)


def fit_field(x: np.ndarray, labels: np.ndarray, own: np.ndarray, around: np.ndarray, steps: int = 300, decay: float = 1e-3, seed: int = 1) -> Field:
    """The weights of the greatest pseudo-likelihood: each label given its token's features and the labels around it.

    `own` marks tokens whose label isn't that of their like ones only; `around` has the columns of `surroundings`.
    A third of the tokens are shown without the words before them, and a third of those with a label of their
    own without their like ones, so that neither alone carries a label.
    """
    n, k = PLAIN + 1, len(labels)
    truth, draw = np.eye(n)[labels], np.random.default_rng(seed)
    before, after, like = around[:, :n], around[:, n : 2 * n], around[:, 2 * n :]
    like = like * ~(own & (draw.random(k) < 1 / 3))[:, None]
    x = x.copy()
    x[draw.random(k) < 1 / 3, N_FEATURES - len(HINTS) :] = 0
    w = [np.zeros((N_FEATURES, n)), np.zeros((n, n)), np.zeros((n, n))]
    speed = [np.zeros_like(a) for a in w]
    for _ in range(steps):
        features, chain, skip = (a + 0.9 * v for a, v in zip(w, speed, strict=True))
        miss = (truth - _softmax(x @ features + before @ chain + after @ chain.T + like @ skip)) / k
        both = like.T @ miss
        slope = [x.T @ miss, before.T @ miss + (after.T @ miss).T, (both + both.T) / 2]
        for a, v, s, at in zip(w, speed, slope, (features, chain, skip), strict=True):
            v *= 0.9
            v += 2.0 * (s - decay * at / 10)
            a += v
    return Field(*w)


def infer_labels(model: Field, tokens: Tokens, rounds: int = 10) -> np.ndarray:
    """The chance of each label for each token, by loopy message passing.

    Messages go along the chain of neighbours and between like tokens of a text, however far apart; those of
    a group reach a member as the mean of its others. Tokens inside a pattern's span have its kind for certain.
    """
    known, linked, group = np.array(tokens.known), np.array(tokens.linked)[:, None], np.array(tokens.group)
    own = _matrix(tokens.features) @ model.features
    own = np.where(known[:, None] < 0, own, np.where(np.arange(PLAIN + 1) == known[:, None], 0.0, -1e3))
    alone = (np.bincount(group)[group] == 1)[:, None]
    forth, back, like = np.zeros_like(own), np.zeros_like(own), np.zeros_like(own)
    for _ in range(rounds):
        down = np.log(_softmax(own + forth + like) @ np.exp(model.chain))
        up = np.log(_softmax(own + back + like) @ np.exp(model.chain.T))
        new_forth, new_back = np.zeros_like(own), np.zeros_like(own)
        new_forth[1:] = down[:-1] * linked[1:]
        new_back[:-1] = up[1:] * linked[1:]
        shared = _others_mean(_softmax(own + forth + back), group) @ np.exp(model.skip)
        new_like = np.where(alone, 0.0, np.log(np.where(alone, 1.0, shared)))
        forth, back, like = (forth + new_forth) / 2, (back + new_back) / 2, (like + new_like) / 2
    return _softmax(own + forth + back + like)


def _is_valid(kind: int, value: str) -> bool:
    digits = NOT_DIGIT.sub("", value)
    if kind == 1:
        return any(s[0] == 1 for s in pattern_spans(value))
    if kind == 2:
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return 7 <= len(digits) <= 15 if kind == 3 else len(value) >= (8 if kind == 4 else 5)


def added_spans(model: Field, tokens: Tokens, texts: list[str], certainty: float) -> dict[int, list[Span]]:
    """By text, the spans of tokens outside the patterns' that the field is certain of; neighbours of a kind make one span."""
    out: dict[int, list[Span]] = defaultdict(list)
    if not tokens.owner:
        return out
    chances = infer_labels(model, tokens)
    kinds = np.where((chances.max(1) >= certainty) & (np.array(tokens.known) < 0), chances.argmax(1), PLAIN)
    runs: list[list[int]] = []
    for i in np.flatnonzero(kinds != PLAIN).tolist():
        if runs and runs[-1][-1] == i - 1 and tokens.linked[i] and kinds[i] == kinds[i - 1]:
            runs[-1].append(i)
        else:
            runs.append([i])
    for run in runs:
        owner, start, end = tokens.owner[run[0]], tokens.spans[run[0]][0], tokens.spans[run[-1]][1]
        if _is_valid(kind := int(kinds[run[0]]), texts[owner][start:end]):
            out[owner].append((kind, start, end))
    return out


# --- on Spark --------------------------------------------------------------------------------------------------------


def _least(rows: pa.Table, sample: tuple[int, ...]) -> pa.Table:
    """Of each label, the rows with the least draws, as many as `sample` says; equal draws (of equal texts) count once."""
    labels, draws = rows["label"].to_numpy(), rows["draw"].to_numpy()
    return rows.take(np.concatenate([(at := np.flatnonzero(labels == k))[np.unique(draws[at], return_index=True)[1][:most]] for k, most in enumerate(sample)]))


def train_field(docs: DataFrame, text_col: str = "text", per_kind: int = 2000, plain: int = 10_000, per_text: int = 8) -> Field | None:
    """A field fitted to about `per_kind` tokens of each kind and `plain` others, drawn from all texts, `per_text` of a label from each.

    The patterns' spans, and values that are named as secrets where they stand, serve as labels; no text
    leaves the cluster, only the numbers that describe drawn tokens. None without any labelled token.
    """
    sample = (per_kind,) * PLAIN + (plain,)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in by_bytes(batches, "text", 1 << 22):
            tokens = Tokens()
            for i, text in enumerate(batch["text"].to_pylist()):
                tokens.add(i, text, pattern_spans(text))
            if not tokens.owner:
                continue
            labels = np.array([4 if seed and kind < 0 else PLAIN if kind < 0 else kind for kind, seed in zip(tokens.known, tokens.seeds, strict=True)])
            owner, group = np.array(tokens.owner), np.array(tokens.group)
            own, labels = labels != PLAIN, spread_labels(labels, group)
            number = np.arange(len(owner)) - np.searchsorted(owner, owner)
            draw = mix(batch["hash"].to_numpy().view(np.uint64)[owner] + mix(number.astype(np.uint64))).view(np.int64)
            order = np.lexsort((draw, labels, owner))
            of_text = (owner * len(sample) + labels)[order]
            i = order[np.arange(len(order)) - np.searchsorted(of_text, of_text) < per_text]
            around = np.hstack(surroundings(labels, np.array(tokens.linked), group))[i]
            features = pa.array([tokens.features[k] for k in i.tolist()], pa.list_(pa.int32()))
            columns = [pa.array(draw[i]), pa.array(labels[i].astype(np.int32)), pa.array(own[i]), features, pa.array(list(around), pa.list_(pa.float64()))]
            rows = pa.table(columns, ["draw", "label", "own", "features", "around"])
            kept = _least(pa.concat_tables([kept, rows]) if kept else rows, sample)
        if kept:
            yield from kept.combine_chunks().to_batches()

    text = whole_text(text_col)
    rows = docs.select(F.xxhash64(text).alias("hash"), text.alias("text"))
    drawn = rows.mapInArrow(describe, "draw long, label int, own boolean, features array<int>, around array<double>").dropDuplicates(["label", "draw"])
    shares = 16  # of a label, so that no task gets all its rows
    place = F.row_number().over(Window.partitionBy("label", F.pmod("draw", F.lit(shares))).orderBy("draw"))
    most = F.when(F.col("label") == PLAIN, plain).otherwise(per_kind) / shares
    rows = drawn.withColumn("place", place).where(F.col("place") <= F.ceil(most)).drop("place").toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    labels = rows["label"].to_numpy()
    if not (labels != PLAIN).any():
        return None
    return fit_field(_matrix(rows["features"].to_pylist()), labels, rows["own"].to_numpy(), np.array(rows["around"].to_pylist()))


def find_private_data(
    docs: DataFrame, model: Field | None, id_col: str = "doc_id", text_col: str = "text", certainty: float = 0.9, batch_bytes: int = 1 << 22
) -> DataFrame:
    """One row per document: its id, and arrays `base` and `added` of spans (kind, start, end).

    `base` are the patterns' spans, kind by kind in the order of PATTERN_KINDS, then by start. `added` are
    those that the field finds outside them with at least `certainty`: more of the same kinds (a number
    without its plus sign, the name of an address that stands elsewhere in the text) and secrets.
    Starts and ends are in characters, ends exclusive.

    A NULL text counts as empty; repeated rows and NULL ids give a row each. Without a model nothing is added.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", batch_bytes):
            texts = batch["text"].to_pylist()
            base, tokens = [pattern_spans(text) for text in texts], Tokens()
            if model:
                for i, text in enumerate(texts):
                    tokens.add(i, text, base[i])
            added = added_spans(model, tokens, texts, certainty)
            columns = []
            for spans in (base, [sorted(added[i]) for i in range(len(texts))]):
                rows = [[{"kind": KINDS[kind], "start": start, "end": end} for kind, start, end in own] for own in spans]
                columns.append(pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))))
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "base", "added"])

    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, base {spans}, added {spans}").withColumnRenamed("id", id_col)
