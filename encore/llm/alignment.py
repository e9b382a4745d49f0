"""Which tokens of two tokenizers stand for the same bytes, and how often across a corpus.

Both tokenizers read the same bytes, so two of their tokens are linked where their byte ranges
overlap. Counting the links of all token pairs takes more room than the texts, so records are
kept in compressed runs:

1. Each task tokenizes a run of documents and sorts its links by pair, the second tokenizer's
   id first. The run keeps its pair-document records. Its distinct pairs with their totals are
   cut by a hash (the radix) of the second id.
2. All runs' pairs of one radix meet in one task, which merges them with a heap into the totals
   of the corpus. Ids of the second tokenizer come one after the other, so the highest total of
   each is known at once. Every run is sent the totals of its own pairs.
3. Each run adds them up by document.

Records of documents never leave their run, however frequent a pair is. A merging task holds
the distinct pairs of its radix, which the two vocabularies bound.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm import tokens
from encore.llm.text import BYTES_AS_WRITTEN, Chunk, _hash_ranges, chunks
from encore.session import default_parallelism, new_work_dir
from encore.sources.store import materialize

RUN_LINKS = 2_000_000  # links sorted at a time; a longer text is a run of its own
MERGED_RUNS = 64       # runs that a heap merges at a time
MAX_RADIXES = 1024     # keeps the pieces of a run's pairs from becoming tiny
_ID_BITS = 21          # more than any vocabulary needs

_DOCUMENT = pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                       ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())])
_RUNS = pa.schema([("run", pa.int64()), ("documents", pa.list_(_DOCUMENT)),
                   ("pairs", pa.list_(pa.binary())), ("records", pa.binary())])


def pack_numbers(*columns: np.ndarray) -> bytes:
    """64-bit columns of one length, compressed. Ascending ones take least room."""
    steps = b"".join(np.diff(c.astype(np.int64), prepend=0).tobytes() for c in columns)
    # Equal bytes of neighbouring numbers compress best side by side.
    planes = np.frombuffer(steps, np.uint8).reshape(-1, 8).T.tobytes()
    return len(columns).to_bytes(1, "little") + zstandard.compress(planes, 1)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8)
    steps = np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64)
    return np.cumsum(steps.reshape(data[0], -1), axis=1)


class Vocabulary(NamedTuple):
    """The bytes of every token, one after the other."""

    data: np.ndarray
    starts: np.ndarray
    widths: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> Vocabulary:
        widths = np.array([len(p) for p in pieces], np.int64)
        return cls(np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(widths) - widths, widths)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return tokens._gather(self.data, self.starts[ids], self.widths[ids])


@lru_cache(maxsize=1)
def _byte_level(path: str) -> Vocabulary:
    """Byte-level tokens spell printable Latin-1 bytes as themselves and the other 68 bytes, in
    order, as the characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(other)}
    vocabulary = tokens.load(path, True)[0].get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        pieces[number] = bytes(byte_of[c] for c in token if c in byte_of)
    return Vocabulary.of(pieces)


@lru_cache(maxsize=1)
def _sentence_pieces(path: str):
    """(processor, vocabulary, id of a space alone) of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_file=path)
    spell = lambda k: (bytes([int(processor.id_to_piece(k)[3:5], 16)]) if processor.is_byte(k)
                       else processor.id_to_piece(k).replace("▁", " ").encode())
    return processor, Vocabulary.of([spell(k) for k in range(len(processor))]), processor.piece_to_id("▁")


def encode_pieces(chunk: Chunk, path: str, known: tokens.KnownPieces) -> tokens.TokenRuns:
    """Sentencepiece ids of every text, each of which begins with the space that the tokenizer
    puts there itself. New words go to ``known``.

    No token has a space after another character, so the words that begin at such spaces are
    tokenized apart, and each distinct one once."""
    processor, _, alone = _sentence_pieces(path)
    space = chunk.data == 0x20
    edge = np.zeros(len(chunk.data) + 1, bool)
    edge[chunk.offsets] = True
    begins = edge[:-1].copy()
    begins[1:] |= space[1:] & ~space[:-1]
    starts = np.flatnonzero(begins)
    ends = np.append(starts, len(chunk.data))[1:]
    hashes = _hash_ranges(chunk.data, starts, ends, BYTES_AS_WRITTEN)
    distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    if len(known.hashes) > tokens._KNOWN:
        known.__init__()
    new = np.flatnonzero(known.unknown(distinct))
    raw = chunk.data.tobytes()
    words = [raw[starts[k] + 1:ends[k]].decode() for k in sample[new]]
    # An empty word is a space at the end of a text.
    found = [ids or [alone] for ids in processor.encode(words, num_threads=1)]
    count = np.fromiter(map(len, found), np.int64, len(found))
    known.add(distinct[new], np.cumsum(count) - count, count,
              np.fromiter(chain.from_iterable(found), np.uint32, count.sum()))
    at = np.searchsorted(known.hashes, distinct)[which]
    total = np.concatenate([[0], np.cumsum(known.count[at])])
    return tokens.TokenRuns(tokens._gather(known.ids, known.first[at], known.count[at]),
                            total[np.searchsorted(starts, chunk.offsets)])


def with_leading_space(chunk: Chunk) -> Chunk:
    """The texts that are not empty, each after a space; empty ones stay empty."""
    filled = np.diff(chunk.offsets) > 0
    data = np.insert(chunk.data, chunk.offsets[:-1][filled], 0x20)
    return Chunk(chunk.first, chunk.offsets + np.concatenate([[0], np.cumsum(filled)]), data)


class Side(NamedTuple):
    """One tokenizer's tokens of a chunk: ids, the bytes at which they end, first of each text."""

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _sides(chunk: Chunk, runs: list[tokens.TokenRuns], vocabularies: list[Vocabulary]) -> list[Side]:
    """Both sides, without the texts whose bytes either tokenizer fails to give back."""
    good = np.diff(chunk.offsets) > 0
    for run, vocabulary in zip(runs, vocabularies):
        total = np.concatenate([[0], np.cumsum(vocabulary.widths[run.ids])])
        size = np.diff(total[run.offsets])
        good &= size == np.diff(chunk.offsets)
        # Only texts of equal length are compared byte by byte.
        own, text = np.repeat(good, np.diff(run.offsets)), np.repeat(good, np.diff(chunk.offsets))
        differs = np.flatnonzero(text)[vocabulary.spell(run.ids[own]) != chunk.data[text]]
        good[np.searchsorted(chunk.offsets, differs, "right") - 1] = False
    sides = []
    for run, vocabulary in zip(runs, vocabularies):
        count = np.diff(run.offsets)
        ids = run.ids[np.repeat(good, count)].astype(np.int64)
        skipped = np.cumsum(np.where(good, 0, np.diff(chunk.offsets)))  # bytes of texts left out so far
        ends = np.cumsum(vocabulary.widths[ids]) + np.repeat(skipped, np.where(good, count, 0))
        sides.append(Side(ids, ends, np.concatenate([[0], np.cumsum(np.where(good, count, 0))])))
    return sides


@lru_cache(maxsize=4)
def _decimals(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(ASCII digits, then zeros; number of digits) of all numbers of so many bits."""
    text = np.arange(1 << bits).astype("S8")
    return text.view(np.uint8).reshape(-1, 8), np.char.str_len(text)


class Ends(NamedTuple):
    """The byte positions of a chunk at which tokens end, and how many do up to each position."""

    here: np.ndarray
    until: np.ndarray

    @classmethod
    def of(cls, here: np.ndarray) -> Ends:
        return cls(here, np.cumsum(here, dtype=np.int32))

    def before(self, at: np.ndarray) -> np.ndarray:
        return self.until[at] - self.here[at]


def _spelled_groups(a: Side, b: Side, of_a: Ends, of_b: Ends, shared: Ends) -> tuple[np.ndarray, np.ndarray]:
    """Text of all groups ("a1,a2|b1;a3|b2,b3;") and where each token's part of it begins."""
    last = np.flatnonzero(shared.here)
    # A group's tokens of the first side come before those of the second.
    earlier_b = np.concatenate([[0], of_b.until[last]])
    place_a = np.arange(len(a.ids)) + earlier_b[shared.before(a.ends)]
    place_b = np.arange(len(b.ids)) + of_a.until[last][shared.before(b.ends)]
    ids, mark = np.empty(len(a.ids) + len(b.ids), np.int64), np.full(len(a.ids) + len(b.ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a.ids, b.ids
    mark[place_a[of_a.before(last)]] = ord("|")
    mark[place_b[of_b.before(last)]] = ord(";")
    numbers, widths = _decimals(int(ids.max(initial=0)).bit_length())
    table = numbers[ids]
    table[:, -1] = mark
    table = table.reshape(-1)
    return table[table > 0], np.concatenate([[0], np.cumsum(widths[ids] + 1)])


class Links(NamedTuple):
    """The aligned texts of a chunk: figures of each, and the linked ids of all in order."""

    rows: list[dict]
    text: np.ndarray  # of every link
    a: np.ndarray
    b: np.ndarray


def align(chunk: Chunk, doc_ids: list, runs: list[tokens.TokenRuns], vocabularies: list[Vocabulary]) -> Links:
    a, b = _sides(chunk, runs, vocabularies)
    marks = np.zeros((2, len(chunk.data) + 1), bool)
    marks[0, a.ends] = marks[1, b.ends] = True
    of_a, of_b, shared, either = map(Ends.of, (*marks, marks[0] & marks[1], marks[0] | marks[1]))
    n_groups, link_offsets = np.diff(shared.until[chunk.offsets]), either.until[chunk.offsets]
    # Between two neighbouring ends of either side lies exactly one token of each.
    ends = np.flatnonzero(either.here)
    spelled, begins = _spelled_groups(a, b, of_a, of_b, shared)
    begins = begins[a.offsets + b.offsets]
    rows = []
    for k in range(len(chunk.offsets) - 1):
        text = spelled[begins[k]:begins[k + 1]].tobytes()[:-1]
        rows.append({"doc_id": doc_ids[chunk.first + k], "n_a": int(a.offsets[k + 1] - a.offsets[k]),
                     "n_b": int(b.offsets[k + 1] - b.offsets[k]), "n_groups": int(n_groups[k]),
                     "n_links": int(link_offsets[k + 1] - link_offsets[k]),
                     "groups_sha256": hashlib.sha256(text).hexdigest() if text else ""})
    return Links(rows, np.repeat(np.arange(len(rows)), np.diff(link_offsets)),
                 a.ids[of_a.before(ends)], b.ids[of_b.before(ends)])


def make_run(number: int, parts: list[Links], radixes: int) -> pa.RecordBatch:
    """One row: the documents, their pairs by radix with totals, and the pair-document records."""
    rows = [row for part in parts for row in part.rows]
    first = np.cumsum([0] + [len(part.rows) for part in parts])
    document = np.concatenate([part.text + at for part, at in zip(parts, first)])
    a, b = (np.concatenate([part[k] for part in parts]) for k in (2, 3))
    key = (b % radixes << 2 * _ID_BITS) + (b << _ID_BITS) + a
    order = np.argsort(key, kind="stable")  # documents stay in order within a pair
    key, document = key[order], document[order]
    new_pair = np.append(True, key[1:] != key[:-1])[:len(key)]
    new_record = new_pair | np.append(True, document[1:] != document[:-1])[:len(key)]
    pair_at, record_at = np.flatnonzero(new_pair), np.flatnonzero(new_record)
    records = pack_numbers(np.cumsum(new_pair)[record_at], document[record_at],
                           np.diff(record_at, append=len(key)))
    total, pairs = np.diff(pair_at, append=len(key)), key[pair_at]
    cuts = np.searchsorted(pairs, np.arange(radixes + 1) << 2 * _ID_BITS)
    segments = [pack_numbers(pairs[i:j], total[i:j]) if j > i else None for i, j in zip(cuts, cuts[1:])]
    return pa.record_batch([pa.array([v], f.type) for v, f in zip((number, rows, segments, records), _RUNS)],
                           schema=_RUNS)


def merge_pairs(runs: list[np.ndarray]) -> np.ndarray:
    """Runs of (ascending pairs, totals) merged into one by a heap."""
    streams = [zip(*run.tolist()) for run in runs]
    merged = [(pair, sum(total for _, total in same))
              for pair, same in groupby(heapq.merge(*streams, key=itemgetter(0)), key=itemgetter(0))]
    return np.array(merged, np.int64).reshape(-1, 2).T


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge all segments of a radix, then answer each of them. Rows come by radix, and each
    segment twice: first to be counted, then to be answered."""
    totals, waiting, current = np.zeros((2, 0), np.int64), [], None
    for batch in batches:
        for radix, answering, run, pairs in zip(*(column.to_pylist() for column in batch.columns)):
            if radix != current:
                totals, waiting, best, current = np.zeros((2, 0), np.int64), [], None, radix
            if not answering:
                waiting.append(unpack_numbers(pairs))
                if len(waiting) == MERGED_RUNS:
                    totals, waiting = merge_pairs([totals, *waiting]), []
                continue
            if best is None:
                totals, waiting = merge_pairs([totals, *waiting]), []
                side = totals[0] >> _ID_BITS
                first = np.flatnonzero(np.diff(side, prepend=-1))
                best = np.repeat(np.maximum.reduceat(totals[1], first), np.diff(first, append=len(side)))
            at = np.searchsorted(totals[0], unpack_numbers(pairs)[0])
            answer = pack_numbers(totals[1][at], totals[1][at] == best[at])
            yield pa.record_batch([pa.array([run]), pa.array([radix], pa.int32()), pa.array([answer])],
                                  ["run", "radix", "answer"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each run: links whose total is the highest, and the sum of totals."""
    for batch in batches:
        for documents, records, answers in zip(*(column.to_pylist() for column in batch.columns)):
            n_best, count_sum = np.zeros((2, len(documents)), np.int64)
            if answers:
                total, best = np.concatenate([unpack_numbers(x["answer"]) for x in answers], axis=1)
                pair, document, times = unpack_numbers(records)
                np.add.at(n_best, document, times * best[pair - 1])
                np.add.at(count_sum, document, times * total[pair - 1])
            columns = [pa.array([d[f.name] for d in documents], f.type) for f in _DOCUMENT]
            yield pa.record_batch([*columns, pa.array(n_best), pa.array(count_sum)],
                                  [*(f.name for f in _DOCUMENT), "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None,
                     radixes: int | None = None, run_links: int = RUN_LINKS) -> DataFrame:
    """Link the tokens of two tokenizers in every one of ``docs`` (doc_id, text).

    A space is put before each text. Side a is a byte-level BPE file, side b a sentencepiece
    model (defaults: byte_bpe_50k.json and piece_bpe_32k.model in TOKENIZER_DIR); all executors
    must be able to read both. One row per document: n_a and n_b tokens; n_groups, the parts
    between bytes at which tokens of both sides end; n_links, pairs of overlapping tokens;
    groups_sha256 of the groups' ids ("a1,a2|b1;a3|b2,b3"). Each link of an id pair counts
    towards its total over all documents: count_sum adds the totals up over the document's
    links, and n_best counts the links whose total is the highest of their b id.

    Texts that are null, empty or not given back exactly by either tokenizer have no tokens:
    zeros and an empty groups_sha256. Strings of special tokens are plain text. A null doc_id
    stays null; repeated rows count each time; an empty table gives no rows; other columns are
    ignored. ``radixes`` is the number of groups in which pairs are counted (default: the session's
    shuffle partitions, at most 1024).
    """
    byte_path = byte_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_path = piece_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    spark = docs.sparkSession
    radixes = radixes or min(default_parallelism(spark), MAX_RADIXES)

    def make_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokens.KnownPieces(), tokens.KnownPieces()
        number, parts, links = TaskContext.get().partitionId() << 36, [], 0
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for chunk in map(with_leading_space, chunks(batch.column(1))):
                runs = [tokens.encode(chunk, byte_path, known[0], plain=True),
                        encode_pieces(chunk, piece_path, known[1])]
                parts.append(align(chunk, doc_ids, runs, [_byte_level(byte_path), _sentence_pieces(piece_path)[1]]))
                links += len(parts[-1].text)
                if links >= run_links:
                    yield make_run(number, parts, radixes)
                    number, parts, links = number + 1, [], 0
        if parts:
            yield make_run(number, parts, radixes)

    folder = new_work_dir(spark, "alignment")
    runs = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        make_runs, "run long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, "
                   "n_links: long, groups_sha256: string>>, pairs array<binary>, records binary"), folder)
    segments = runs.select("run", F.posexplode("pairs").alias("radix", "pairs")).where("pairs IS NOT NULL")
    twice = segments.select("radix", F.explode(F.array(F.lit(False), F.lit(True))).alias("answering"), "run", "pairs")
    answers = (twice.repartition(radixes, "radix").sortWithinPartitions("radix", "answering")
               .mapInArrow(_count, "run long, radix int, answer binary")
               .groupBy("run").agg(F.array_sort(F.collect_list(F.struct("radix", "answer"))).alias("answers")))
    return runs.join(answers, "run", "left").select("documents", "records", "answers").mapInArrow(
        _add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "n_best long, count_sum long")
