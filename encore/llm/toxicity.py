"""Finding toxic spans with a linear-chain conditional random field.

Every word is tagged clean or toxic. A word's own score is the sum of learned weights of the
word and its beginnings (so that unseen endings are covered); neighbouring tags influence
each other. Forward and backward passes give each word's probability of being toxic. A
document scores as high as its most certain word, and words above one half give the spans.

Documents are labelled, words are not. Words of toxic documents count as labelled toxic when
they, or a beginning of theirs, hardly ever occur in clean documents and often occur in toxic
ones, each time between other words. However often a text or passage is copied, it counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.llm.text import BYTES_FOLDED, Chunk, Spans, _hash_ranges, chunks, mix, words
from encore.session import checkpoint, default_parallelism

MAX_DOCS = 3000      # labelled documents per class that the model learns from
STARTS = (3, 4, 5)   # bytes of a word's beginnings
MIN_ODDS = 20.0      # how much more often toxic documents hold a telling word
NEAR = 4             # words learned from around one with a telling feature; the rest are alike
STEPS, RATE, DECAY = 60, 1.0, 1e-4

# Everything but letters, digits and bytes of longer characters separates words.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def features(chunk: Chunk) -> tuple[Spans, np.ndarray]:
    """Words of a chunk and, per word, the hashes of its beginnings and of itself."""
    found = words(chunk, fold_case=True, between=BETWEEN)
    size = found.ends - found.starts
    columns = []
    for k in STARTS:
        begin = _hash_ranges(chunk.data, found.starts, np.minimum(found.starts + k, found.ends), BYTES_FOLDED)
        columns.append(np.where(size >= k, begin ^ np.uint64(k), np.uint64(0)))
    return found, np.column_stack([*columns, found.hashes])


def _chain(steps: np.ndarray) -> np.ndarray:
    """Row vectors v[i] = v[i-1] steps[i], each scaled to sum 1, from v[-1] = (1, 1).

    The sequence is cut into equal blocks. All blocks advance together, one matrix at a time,
    then a pass over the blocks brings in what lies before each.
    """
    n = len(steps)
    length = max(1, int(np.sqrt(n)))
    blocks = -(-n // length)
    a = np.broadcast_to(np.eye(2), (blocks * length, 2, 2)).copy()
    a[:n] = steps
    a = a.reshape(blocks, length, 2, 2).transpose(1, 2, 3, 0).copy()
    for i in range(1, length):
        p, q = a[i - 1], a[i]
        a[i] = p[:, :1] * q[:1] + p[:, 1:] * q[1:]
        a[i] /= a[i].sum((0, 1))
    carried = np.ones((2, blocks))
    for b in range(1, blocks):
        v = carried[:, b - 1] @ a[-1, :, :, b - 1]
        carried[:, b] = v / v.sum()
    out = (carried[0] * a[:, 0] + carried[1] * a[:, 1]).transpose(2, 0, 1).reshape(-1, 2)[:n]
    return out / out.sum(1, keepdims=True)


class Tagger(NamedTuple):
    """Weights by feature (ascending hashes), log weights of tag pairs and of first tags."""

    hashes: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: np.ndarray
    first: np.ndarray

    def known(self, marks: np.ndarray) -> np.ndarray:
        """Positions of features in ``hashes``; -1 for others."""
        if not len(self.hashes):
            return np.full(marks.shape, -1)
        at = np.minimum(np.searchsorted(self.hashes, marks), len(self.hashes) - 1)
        return np.where(self.hashes[at] == marks, at, -1)

    def passes(self, known: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(step matrices, forward, backward) of words in reading order; ``starts`` marks the
        first word of each text, whose matrix forgets what came before."""
        score = np.append(self.weights, 0.0)[known].sum(1) + self.bias
        steps = np.exp(np.where(starts[:, None, None], self.first[None, None], self.pairs[None]))
        steps[:, :, 1] *= np.exp(np.clip(score, -30, 30))[:, None]
        forward = _chain(steps)
        backward = np.full((len(steps), 2), 0.5)
        backward[:-1] = _chain(steps[:0:-1].transpose(0, 2, 1))[::-1]
        return steps, forward, backward

    def toxic(self, known: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Probability of the tag toxic for every word."""
        _, forward, backward = self.passes(known, starts)
        both = forward * backward
        return both[:, 1] / both.sum(1)


def _text_starts(found: Spans) -> np.ndarray:
    starts = np.zeros(len(found.hashes) + 1, bool)
    starts[found.first_of_text] = True
    return starts[:-1]


def _tells(bad: np.ndarray, clean: np.ndarray, texts: int, toxic: int, features: int) -> np.ndarray:
    """Whether features in ``bad`` of the ``toxic`` texts and ``clean`` of the others mark toxic ones."""
    odds = ((bad + 0.5) / toxic) / ((clean + 0.5) / (texts - toxic))
    # Of so many features some fall on toxic texts by chance; these must be beyond that.
    chance = bad * np.log(texts / toxic)
    return (chance >= np.log(features) + 2) & (odds >= MIN_ODDS)


def _apart(slots: np.ndarray, owner: np.ndarray, before: np.ndarray, after: np.ndarray, count: int) -> np.ndarray:
    """How many texts hold each of ``count`` features independently, given its places in reading
    order. Only the first place in a text counts, and no two that count have the same word before
    or the same word after. An edited copy still shares one of the two with its original."""
    own, kept = slots.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), np.arange(len(slots))
    for beside in (owner.astype(np.uint64), before, after):
        _, first = np.unique(mix(beside[kept]) ^ own[kept], return_index=True)
        kept = kept[np.sort(first)]
    return np.bincount(slots[kept], minlength=count)


def _count_features(column: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, texts with each, toxic texts with each) of some texts, features ascending."""
    seen, owners = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
    for chunk in chunks(column):
        found, marks = features(chunk)
        mark, owner = marks.ravel(), np.repeat(found.text_index() + chunk.first, marks.shape[1])
        order = np.lexsort((mark, owner))
        mark, owner = mark[order], owner[order]
        new = np.append(True, (mark[1:] != mark[:-1]) | (owner[1:] != owner[:-1]))[:len(mark)]
        seen.append(mark[new])
        owners.append(toxic[owner[new]])
    names, which, texts = np.unique(np.concatenate(seen), return_inverse=True, return_counts=True)
    return names, texts, np.bincount(which[np.concatenate(owners)], minlength=len(names))


class Near(NamedTuple):
    """Words around those with a telling feature, in reading order: their features' places among
    the telling ones (-1: none), text, whether a run starts there, and the words beside them."""

    known: np.ndarray
    owner: np.ndarray
    starts: np.ndarray
    before: np.ndarray
    after: np.ndarray


def _near_words(column: pa.Array, names: np.ndarray) -> Near:
    model, parts = _untrained(names), []
    for chunk in chunks(column if len(column) else pa.array([""])):
        found, marks = features(chunk)
        known, owner = model.known(marks), found.text_index()
        # Texts are set apart, so that none reaches into the next.
        place = np.arange(len(owner)) + 2 * NEAR * owner
        tells = np.zeros(place.max(initial=0) + 1, bool)
        tells[place] = (known >= 0).any(1)
        near = np.flatnonzero(np.convolve(tells, np.ones(2 * NEAR + 1), "full")[NEAR:-NEAR][place] > 0)
        breaks = np.append(True, (np.diff(near) > 1) | (np.diff(owner[near]) > 0))[:len(near)]
        word = np.concatenate([np.zeros(1, np.uint64), marks[:, -1], np.zeros(1, np.uint64)])
        parts.append((known[near], owner[near] + chunk.first, breaks, word[near], word[near + 2]))
    return Near(*map(np.concatenate, zip(*parts)))


def _untrained(names: np.ndarray) -> Tagger:
    return Tagger(names, np.zeros(len(names)), -2.0, np.log([[0.99, 0.01], [0.5, 0.5]]), np.log([0.99, 0.01]))


def learn(texts: list[str | None], toxic: np.ndarray) -> Tagger:
    """Fit the tagger to texts in memory and their labels (1: toxic). Copies of a text count once."""
    distinct = dict.fromkeys(zip(texts, (np.asarray(toxic) == 1).tolist()))
    toxic, column = np.array([y for _, y in distinct], bool), pa.array([t for t, _ in distinct], pa.string())
    if not toxic.any() or toxic.all():
        return _untrained(np.zeros(0, np.uint64))
    names, held, bad = _count_features(column, toxic)
    telling = _tells(bad, held - bad, len(toxic), toxic.sum(), max(1, len(names))) & (names != 0)
    return train(names[telling], (held - bad)[telling], len(names), _near_words(column, names[telling]), toxic)


def train(names: np.ndarray, clean: np.ndarray, features_seen: int, near: Near, toxic: np.ndarray) -> Tagger:
    """Fit the tagger to the words near telling features ``names``, which ``clean`` clean texts
    hold. ``toxic`` has the label of every text, those without such words included."""
    empty = _untrained(np.zeros(0, np.uint64))
    if not len(names):
        return empty
    pairs, first = empty.pairs, empty.first
    known, owner, starts, before, after = near
    places, columns = np.nonzero(known >= 0)
    slots = known[places, columns]
    bad = toxic[owner[places]]
    at = places[bad]
    apart = _apart(slots[bad], owner[at], before[at], after[at], len(names))
    used = np.append(_tells(apart, clean, len(toxic), toxic.sum(), features_seen), False)
    if not used.any():
        return empty
    known = np.where(used, np.cumsum(used) - 1, -1)[known]
    used = np.flatnonzero(used)
    model = empty._replace(hashes=names[used], weights=np.zeros(len(used)))
    truth = (known >= 0).any(1) & toxic[owner]
    places, columns = np.nonzero(known >= 0)
    slots = known[places, columns]
    follows = np.flatnonzero(~starts)
    joint = lambda a, b: np.bincount(2 * a + b, minlength=4).reshape(2, 2)
    tags = truth.astype(int)
    goal = np.concatenate([np.bincount(slots, tags[places], len(used)), [tags.sum()],
                           joint(tags[follows - 1], tags[follows]).ravel(), np.bincount(tags[starts], minlength=2)])
    theta = np.concatenate([model.weights, [model.bias], pairs.ravel(), first])
    squares = np.full(len(theta), 1e-8)
    for _ in range(STEPS):  # ascend the likelihood, with steps scaled per weight
        model = model._replace(weights=theta[:len(used)], bias=theta[len(used)],
                               pairs=theta[-6:-2].reshape(2, 2), first=theta[-2:])
        steps, forward, backward = model.passes(known, starts)
        p = forward * backward
        p /= p.sum(1, keepdims=True)
        two = forward[follows - 1][:, :, None] * steps[follows] * backward[follows][:, None]
        two = (two / two.sum((1, 2), keepdims=True)).sum(0)
        expected = np.concatenate([np.bincount(slots, p[places, 1], len(used)), [p[:, 1].sum()],
                                   two.ravel(), p[starts].sum(0)])
        slope = (goal - expected) / len(toxic) - DECAY * theta
        squares += slope ** 2
        theta = theta + RATE * slope / np.sqrt(squares)
    return model._replace(weights=theta[:len(used)], bias=theta[len(used)],
                          pairs=theta[-6:-2].reshape(2, 2), first=theta[-2:])


def held_out(doc_id: Column) -> Column:
    """One fifth of all ids, never learned from. A null id counts as an empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_DOCS) -> Tagger:
    """Learn from at most ``max_docs`` documents per class (``labels``: doc_id, toxic),
    chosen by the hash of their ids, none of them held out."""
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    draw = lambda kind: usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    chosen = F.broadcast(draw(1).unionByName(draw(0)))  # two rows per document allowed, at most
    # Whole texts stay in the tasks; the driver gets counts and the words near telling ones.
    sample = checkpoint(docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
                        .select("text", (F.col("toxic") == 1).alias("toxic")).distinct()
                        .withColumn("owner", F.xxhash64("text", "toxic"))
                        .repartition(default_parallelism(docs.sparkSession), "owner"))
    labels = sample.select("owner", "toxic").toPandas().sort_values("owner")
    toxic, owners = labels["toxic"].to_numpy(bool), labels["owner"].to_numpy(np.int64)
    if not toxic.any() or toxic.all():
        return _untrained(np.zeros(0, np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, held, bad = _count_features(batch.column(0), batch.column(1).to_numpy(zero_copy_only=False))
            yield pa.record_batch([pa.array(names.view(np.int64)), pa.array(held), pa.array(bad)], ["name", "held", "bad"])

    counted = checkpoint(sample.select("text", "toxic").mapInArrow(count, "name long, held long, bad long")
                         .groupBy("name").agg(F.sum("held").alias("held"), F.sum("bad").alias("bad")))
    seen = counted.count()

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            tells = _tells(rows["bad"], rows["held"] - rows["bad"], len(toxic), toxic.sum(), seen)
            yield rows[tells & (rows["name"] != 0)]

    telling = counted.mapInPandas(choose, counted.schema).toPandas()
    names = telling["name"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    names, clean = names[order], (telling["held"] - telling["bad"]).to_numpy(np.int64)[order]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = _near_words(batch.column(0), names)
            columns = {"owner": batch.column(1).to_numpy()[near.owner], "place": np.arange(len(near.owner)), "starts": near.starts,
                       "before": near.before.view(np.int64), "after": near.after.view(np.int64)}
            columns |= {f"known{k}": near.known[:, k].astype(np.int64) for k in range(len(STARTS) + 1)}
            yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})

    kinds = "owner long, place long, starts boolean, before long, after long"
    rows = (sample.select("text", "owner").mapInArrow(gather, kinds + "".join(f", known{k} long" for k in range(len(STARTS) + 1)))
            .toPandas().sort_values(["owner", "place"]))
    near = Near(rows[[f"known{k}" for k in range(len(STARTS) + 1)]].to_numpy(np.int64), np.searchsorted(owners, rows["owner"]),
                rows["starts"].to_numpy(bool), *(rows[side].to_numpy(np.int64).view(np.uint64) for side in ("before", "after")))
    return train(names, clean, seen, near, toxic)


def score_toxicity(docs: DataFrame, model: Tagger, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans`` (start and length in characters).

    ``keep`` names the columns to return (default: all). Null and empty texts, and texts
    without words, score 0 and have no spans. Columns named like the new ones are replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("toxicity", "toxic_spans")]
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = Tagger(*shared.value)
        for batch in batches:
            text = batch.column(batch.num_columns - 1)
            for chunk in chunks(text):
                found, marks = features(chunk)
                count = len(chunk.offsets) - 1
                best = np.zeros(count)
                spans = [[] for _ in range(count)]
                if len(marks):
                    p = tagger.toxic(tagger.known(marks), _text_starts(found))
                    owner = found.text_index()
                    np.maximum.at(best, owner, p)
                    chars = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
                    for i in np.flatnonzero(p >= 0.5):
                        begin, end = chars[found.starts[i]], chars[found.ends[i]]
                        spans[owner[i]].append({"start": begin - chars[chunk.offsets[owner[i]]],
                                                "length": end - begin})
                rows = batch.slice(chunk.first, count)
                yield pa.record_batch([*rows.columns[:-1], pa.array(best), pa.array(spans, spans_type)],
                                      names=[*keep, "toxicity", "toxic_spans"])

    fields = [docs.schema[c] for c in keep]
    schema = T.StructType([*fields, T.StructField("toxicity", T.DoubleType()), T.StructField(
        "toxic_spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                                 T.StructField("length", T.IntegerType())])))])
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(score, schema)
