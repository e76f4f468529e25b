"""Personal data in texts: exact expressions, and a skip-chain random field for further mentions.

Addresses and numbers in full form are found by expressions.  People then refer
to them again in other forms: a telephone number without its prefix, a card
number with one digit group missing.  Every word with a digit or an ``@`` is a
node of a conditional random field over its document.  Neighbouring nodes are
joined, and so are distant nodes with the same digits or the same address.
Messages passed along these links for some rounds carry the certainty of a full
form to its other mentions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.llm.rows import with_result
from adtrail.llm.texthash import row_sums, utf8

#: Kinds found by expressions, in order, and that of further mentions.
KINDS = ("email", "ip", "card", "phone", "mention")

SPAN = T.StructType([T.StructField("start", T.LongType(), False), T.StructField("end", T.LongType(), False),
                     T.StructField("kind", T.IntegerType(), False)])
FIELDS = T.StructType([T.StructField("spans", T.ArrayType(SPAN, False), False)])

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_LEADING = re.compile(r"\W*+")
#: Log-odds of shapes that the sample doesn't hold.
_UNSEEN = -3.0
#: Weights before any data: shapes count as they are, neighbours pull a little, and the same digits pull strongly.
_PRIOR = np.array([0.0, 1.0, 0.5, 4.0])
_MARKED = np.zeros(256, bool)
_MARKED[list(b"0123456789@")] = True


@dataclass(frozen=True)
class MentionModel:
    """How often each shape is personal data, as log-odds, and the fitted weights of the field.

    These are a constant, the weight of the shape, and the pull of neighbours
    and of nodes that have the same digits or address.
    """

    shapes: dict[str, float]
    constant: float
    shape: float
    near: float
    same: float


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def _luhn(digits: list[int]) -> bool:
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[-1::-2])) % 10 == 0


def full_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, end and place in ``KINDS`` of addresses and numbers, in order.

    For each kind matches are taken from the left without overlap; one that
    fails its check (parts of an IP address, check digit, number of digits)
    still uses up its characters.
    """
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done, 0))
        at = text.find("@", max(done, at + 1))
    found += [(*m.span(), 1) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append((*m.span(), 2))
    found += [(*m.span(), 3) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _nodes(text: str, spans: list[tuple[int, int, int]]) -> tuple[list[tuple[int, int]], list[bool], list[str], list[str]]:
    """Place of each node, whether a full form covers some of it, its shape, and what it has in common with its other mentions."""
    places, sure, shapes, keys, k = [], [], [], [], 0
    for m in _NODE.finditer(text):
        while k < len(spans) and spans[k][1] <= m.start():
            k += 1
        start, end = _LEADING.match(text, m.start(), m.end()).end(), m.end()
        while end > start and not (text[end - 1].isalnum() or text[end - 1] == "_"):
            end -= 1
        core = text[start:end]
        digits = "".join(c for c in core if "0" <= c <= "9")
        places.append((start, start + len(core)))
        sure.append(k < len(spans) and spans[k][0] < m.end())
        shapes.append(re.sub("[0-9]+", lambda d: f"{min(len(d[0]), 20)}N", re.sub("[a-z]+", "a", core.lower()))[:24])
        keys.append(core.lower() if "@" in core else digits[-7:] if len(digits) > 5 else "")
    return places, sure, shapes, keys


def _links(places: list[tuple[int, int]], keys: list[str]) -> list[tuple[int, int, bool]]:
    """Pairs of nodes: neighbours with at most two characters between them, and each node with the next of the same key."""
    links = [(k, k + 1, False) for k in range(len(places) - 1) if places[k + 1][0] - places[k][1] <= 2]
    latest: dict[str, int] = {}
    for k, key in enumerate(keys):
        if key:
            if key in latest:
                links.append((latest[key], k, True))
            latest[key] = k
    return links


def _beliefs(own: np.ndarray, links: list[tuple[int, int, bool]], model: MentionModel, rounds: int) -> np.ndarray:
    """Log-odds of each node after ``rounds`` of loopy message passing."""
    if not links:
        return own
    a, b, same = (np.array(x) for x in zip(*links))
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    pull = np.tanh(np.where(same, model.same, model.near) / 2)
    pull, back = np.concatenate([pull, pull]), np.roll(np.arange(2 * len(a)), len(a))
    sent = np.zeros(len(source))
    for _ in range(rounds):
        total = own + np.bincount(target, sent, minlength=len(own))
        sent = 0.5 * sent + np.arctanh(np.clip(pull * np.tanh((total[source] - sent[back]) / 2), -1 + 1e-12, 1 - 1e-12))
    return own + np.bincount(target, sent, minlength=len(own))


def _marked_rows(texts: pa.Array) -> np.ndarray:
    """The rows whose text has a digit or an ``@``."""
    data, bounds = utf8(texts)
    return np.flatnonzero(row_sums(_MARKED[data], bounds))


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, from ``_PRIOR``, which few data leave as it is."""
    w = _PRIOR.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * (w - _PRIOR))
    return w


def train_mention_model(df: DataFrame, text: str = "text", id_column: str = "doc_id", max_texts: int = 4_000, max_length: int = 20_000) -> MentionModel:
    """Fit the field to the full forms in about ``max_texts`` texts of up to ``max_length`` characters.

    The texts are those whose hashed ids are smallest, so the sample is the same
    in every run, and only they leave the cluster.  Full forms are the labels.
    The weights maximize the pseudo-likelihood: the probability of each node's
    label given those of the nodes that it is linked to.  A node outside of full
    forms that has something in common with one inside may well be a mention of
    it, so it has no label and isn't learnt from.
    """
    share = max_texts / max(df.count(), 1)
    marked = df.where((F.xxhash64(F.col(id_column)) / 2.0**64 + 0.5 < share) & F.col(text).rlike("[0-9@]") & (F.length(text) <= max_length))
    seen: dict[str, list[float]] = {}
    texts = []
    for (value,) in marked.select(text).orderBy(F.xxhash64(text)).collect():
        places, sure, forms, keys = _nodes(value, full_forms(value))
        mentioned = {key for key, covered in zip(keys, sure) if key and covered}
        labelled = [covered or key not in mentioned for key, covered in zip(keys, sure)]
        for form, covered, known in zip(forms, sure, labelled):
            if known:
                seen.setdefault(form, [0.5, 2.0])[0 if covered else 1] += 1
        texts.append((forms, np.array(sure, float), np.array(labelled, bool), _links(places, keys)))
    shapes = {form: float(np.log(yes / no)) for form, (yes, no) in seen.items()}
    rows, labels = [np.zeros((0, 4))], [np.zeros(0)]
    for forms, sure, labelled, links in texts:
        x = np.stack([np.ones(len(forms)), [shapes.get(f, _UNSEEN) for f in forms], np.zeros(len(forms)), np.zeros(len(forms))], axis=1)
        for a, b, same in links:
            if labelled[a] and labelled[b]:
                x[a, 2 + same] += 2 * sure[b] - 1
                x[b, 2 + same] += 2 * sure[a] - 1
        rows.append(x[labelled])
        labels.append(sure[labelled])
    return MentionModel(shapes, *map(float, _fit(np.concatenate(rows), np.concatenate(labels))))


def find_personal_data(df: DataFrame, model: MentionModel, text: str = "text", name: str = "personal", rounds: int = 8,
                       at_least: float = 0.7) -> DataFrame:
    """``df`` with a struct ``name`` of ``spans``: start, end and place in ``KINDS``, in order.

    Offsets count code points from 0 and ends are exclusive.  Full forms always
    stay.  Words that touch no full form are added as mentions if the random
    field gives them a probability of ``at_least``.  NULL texts, and texts
    without a digit or an ``@``, have no spans.  Equal texts get equal results.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known: MentionModel = shared.value
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        rows = _marked_rows(texts)
        for row, value in zip(rows.tolist(), pc.take(texts, pa.array(rows)).to_pylist()):
            spans = found[row] = full_forms(value)
            if not spans:
                continue  # nothing that a mention could refer to
            places, sure, shapes, keys = _nodes(value, spans)
            own = np.where(sure, 12.0, [known.constant + known.shape * known.shapes.get(s, _UNSEEN) for s in shapes])
            likely = _beliefs(own, _links(places, keys), known, rounds) >= np.log(at_least / (1 - at_least))
            spans += [(*places[k], 4) for k in np.flatnonzero(likely & ~np.array(sure))]
            spans.sort()
        flat = [s for spans in found for s in spans]
        columns = [pa.array([s[k] for s in flat], kind) for k, kind in enumerate((pa.int64(), pa.int64(), pa.int32()))]
        bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
        return [pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(columns, SPAN.names))]

    return with_result(df, name, FIELDS, text, compute)
