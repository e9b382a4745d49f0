"""Rejecting documents whose text is unusually hard or easy to predict.

Every language has a modified Kneser-Ney model of word pairs, counted by Spark over all
documents. A document is judged by the counts of the others: its own are subtracted, so text
that appears nowhere else does not vouch for itself.

The counts of pairs grow with the corpus, so no worker holds them all. Documents are taken in
blocks. A block sends its pairs, sorted and compressed, to tasks that each own a share of all
pairs; those return the sum of the surprisal for every document of the block. Only the figures
of single words travel to every worker. The _WORDS most frequent words have figures of their
own; rarer ones count as the unknown word of their language, and share its probability evenly.

Short texts stray further from the usual surprisal (the logarithm of perplexity) than long
ones. So each language has a band for every doubling of the text's length, and a stated share
of its sound documents is rejected: those furthest from the median, measured below and above it
by the distance of the quartile on that side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from encore.llm.text import Chunk, Spans, chunks, lines, ngrams, words
from encore.session import checkpoint, default_parallelism

REJECTED = 0.05   # share of the sound documents of a language and length that a band rejects
MIN_WORDS = 10
MAX_REPEATED = 0.2

_WORDS = 256_000            # words with figures of their own, over all languages
_HASH_BITS = 40             # of a word's key, below 16 bits that name the language
_KEY_BITS = _HASH_BITS + 16
_WORD_SHARES = 256
_BLOCK_WORDS = 1 << 21      # words of a block of documents
_COUNTED_WORDS = 1 << 22    # counts that are added up before they are sent
_SHARE_PAIRS = 1 << 22      # pairs that are looked at together
_STEPS = 1024               # surprisal is summed in whole steps of 1/1024 bit, so order does not matter
_ODD = 0x9E3779B97F4A7C15


def _scatter(keys: np.ndarray, bits: int) -> np.ndarray:
    """Spread keys evenly over all numbers of ``bits`` bits; ``_gather`` turns them back."""
    return (keys * np.uint64(_ODD)) & np.uint64((1 << bits) - 1)


def _gather(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys * np.uint64(pow(_ODD, -1, 1 << 64))) & np.uint64((1 << bits) - 1)


def _hash_first(keys: np.ndarray) -> np.ndarray:
    """Word keys with the language last, so that sorted ones are spread evenly."""
    return ((keys << np.uint64(16)) | (keys >> np.uint64(_HASH_BITS))) & np.uint64((1 << _KEY_BITS) - 1)


def _language_first(keys: np.ndarray) -> np.ndarray:
    return ((keys & np.uint64(0xFFFF)) << np.uint64(_HASH_BITS)) | (keys >> np.uint64(16))


def _shrink(values: np.ndarray) -> bytes:
    """Compressed numbers; the bytes of equal weight lie together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _restore(raw: bytes, kind: type) -> np.ndarray:
    count, size = int.from_bytes(raw[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(raw[8:], count * size, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, count).T).view(kind).reshape(count)


def _shares(keys: np.ndarray, bits: int, shares: int) -> Iterator[tuple[int, slice]]:
    """(share, its part) of sorted, scattered keys."""
    edges = np.searchsorted(keys, np.array([(k << bits) // shares for k in range(shares + 1)], np.uint64))
    for share in np.flatnonzero(np.diff(edges)):
        yield int(share), slice(edges[share], edges[share + 1])


def _add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """(key, sum) of parts of keys and counts, by key."""
    keys, n = (np.concatenate(column) for column in zip(*parts))
    found = np.unique(keys)
    return found, np.bincount(np.searchsorted(found, keys), n, len(found)).astype(np.int64)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[Chunk, Spans, np.ndarray]]:
    """The texts of a batch in chunks, their words, and the words' keys."""
    languages = batch.column("lang").dictionary_encode()
    codes = [0 if name is None else 1 + crc32(name.encode()) % 0xFFFF for name in languages.dictionary.to_pylist()]
    code = np.array([*codes, 0], np.uint64)[languages.indices.fill_null(len(codes)).to_numpy(zero_copy_only=False)]
    for chunk in chunks(batch.column("text")):
        found = words(chunk)
        # The hash 0 is left for a language's unknown word.
        hashes = np.maximum(found.hashes >> np.uint64(64 - _HASH_BITS), np.uint64(1))
        yield chunk, found, (code[chunk.first + found.text_index()] << np.uint64(_HASH_BITS)) | hashes


def _number_bits(known: np.ndarray) -> int:
    """Bits of a word's number; a pair takes twice as many, so that sorted pairs lie close."""
    return max(1, (len(known) - 1).bit_length())


def _pairs(found: Spans, keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(scattered pair, text) of all neighbouring words of one text."""
    text, numbers, bits = found.text_index(), word_numbers(known, keys), _number_bits(known)
    at = np.flatnonzero(text[1:] == text[:-1])
    return _scatter((numbers[at] << np.uint64(bits)) | numbers[at + 1], 2 * bits), text[at]


def _both(pairs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the first and the second word."""
    return (pairs >> np.uint64(bits)).astype(np.int64), (pairs & np.uint64((1 << bits) - 1)).astype(np.int64)


def _runs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of the runs of equal pairs."""
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    return first, np.diff(np.append(first, len(pairs)))


def _steps(pairs: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Rising texts of each pair as distances from the one before."""
    same = pairs[1:] == pairs[:-1]
    steps = texts.copy()
    steps[1:][same] -= texts[:-1][same]
    return steps


def _from_steps(pairs: np.ndarray, steps: np.ndarray) -> np.ndarray:
    total = np.cumsum(steps, dtype=np.int64)
    first, length = _runs(pairs)
    return total - np.repeat(total[first] - steps[first], length)


def _counted(docs: DataFrame, keys_of, bits: int, shares: int) -> DataFrame:
    """Rows (share, keys, n): what ``keys_of`` finds in the texts, added up within blocks and
    dealt so that a share's rows follow each other in one task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            keys, n = _add_up(parts)
            rows = [(share, _shrink(np.diff(keys[at], prepend=np.uint64(0))), _shrink(n[at]))
                    for share, at in _shares(keys, bits, shares)]
            return pa.RecordBatch.from_pylist([dict(zip(("share", "keys", "n"), row)) for row in rows], schema)

        schema = pa.schema({"share": pa.int32(), "keys": pa.binary(), "n": pa.binary()})
        parts, size = [], 0
        for batch in batches:
            for _, found, keys in _texts(batch):
                parts.append(np.unique(keys_of(found, keys), return_counts=True))
                size += len(parts[-1][0])
                if size >= _COUNTED_WORDS:
                    yield packed()
                    parts, size = [], 0
        if size:
            yield packed()

    return (docs.select("lang", "text").mapInArrow(count, "share int, keys binary, n binary")
            .repartitionById(default_parallelism(docs.sparkSession), "share").sortWithinPartitions("share"))


def _by_share(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[dict]]]:
    return groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("share"))


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(keys, counts over all blocks) of each share."""
    for _, rows in _by_share(batches):
        yield _add_up([(np.cumsum(_restore(row["keys"], np.uint64)), _restore(row["n"], np.int64)) for row in rows])


def frequent_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(key, count) of the most frequent words, by key.

    Hashes deal the words into _WORD_SHARES equal shares, and each names its most frequent
    ones. The key of a language's unknown word comes with the number of its different words.
    """
    def most(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, n in _totals(batches):
            keys = _language_first(keys)
            top = np.lexsort((keys, -n))[:_WORDS // _WORD_SHARES]
            language, different = np.unique(keys >> np.uint64(_HASH_BITS), return_counts=True)
            yield pa.record_batch({
                "word": np.concatenate([keys[top], language << np.uint64(_HASH_BITS)]).astype(np.int64),
                "n": np.concatenate([n[top], different])})

    counted = _counted(docs, lambda found, keys: _hash_first(keys), _KEY_BITS, _WORD_SHARES)
    table = counted.mapInArrow(most, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    keys, n = (table.column(name).to_numpy() for name in ("word", "n"))
    order = np.argsort(keys)
    return keys[order].astype(np.uint64), n[order]


def word_numbers(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among the ``known`` ones, or that of its language's unknown word."""
    at = np.searchsorted(known, keys)
    at[at == len(known)] = 0
    new = np.flatnonzero(known[at] != keys)
    at[new] = np.searchsorted(known, keys[new] >> np.uint64(_HASH_BITS) << np.uint64(_HASH_BITS))
    return at.astype(np.uint64)


def pair_figures(docs: DataFrame, known: np.ndarray) -> np.ndarray:
    """One row per known word: how many different words follow it once, twice, three, four and
    more times, how many words follow it in all, and how many different words it follows."""
    shared = docs.sparkSession.sparkContext.broadcast(known)
    size, bits = len(known), _number_bits(known)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((7, size), np.int64)
        for pairs, n in _totals(batches):
            first, second = _both(_gather(pairs, 2 * bits), bits)
            for k in range(5):
                table[k] += np.bincount(first[n == k + 1 if k < 4 else n > 4], minlength=size)
            table[5] += np.bincount(first, n, size).astype(np.int64)
            table[6] += np.bincount(second, minlength=size)
        if table.any():
            yield pa.record_batch({"figures": pa.array([_shrink(table.reshape(-1))], pa.binary())})

    def add(one: bytes, other: bytes) -> bytes:
        return _shrink(_restore(one, np.int64) + _restore(other, np.int64))

    counted = _counted(docs, lambda found, keys: _pairs(found, keys, shared.value)[0], 2 * bits,
                       default_parallelism(docs.sparkSession))
    none = _shrink(np.zeros(7 * size, np.int64))
    total = counted.mapInArrow(figures, "figures binary").rdd.map(lambda row: bytes(row[0])).treeAggregate(none, add, add)
    return _restore(total, np.int64).reshape(7, size)


class KneserNey:
    """What interpolated modified Kneser-Ney probabilities need besides the count of a pair.

    ``known`` are the keys of all words, by language; a word's number is its place there.
    """

    def __init__(self, known: np.ndarray, different: np.ndarray, figures: np.ndarray):
        self.known = known
        self.pairs = int(figures[5].sum())
        self.followed = np.maximum(figures[5], 1)
        self.freed = np.ones(len(known))       # weight of ``usual`` after each word
        self.usual = np.zeros(len(known))      # probability after words that do not tell
        self.sharing = np.ones(len(known))     # different words that go by one number
        codes, first, self.language = np.unique(known >> np.uint64(_HASH_BITS), return_index=True, return_inverse=True)
        self.discounts = np.zeros((len(codes), 4))
        for language, own in enumerate(map(slice, first, [*first[1:], len(known)])):
            self.sharing[own.start] = max(1, different[own.start] - (own.stop - own.start - 1))
            before = figures[6, own]
            discount = self._discounts(*((before == k).sum() for k in (1, 2, 3, 4)))[np.minimum(before, 3)]
            total = max(before.sum(), 1)
            self.usual[own] = (before - discount) / total + (discount.sum() / total if before.any() else 1) / len(before)
            followers = figures[:5, own]
            once, twice, more = self.discounts[language, 1:] = self._discounts(*followers[:4].sum(axis=1))[1:]
            freed = once * followers[0] + twice * followers[1] + more * followers[2:].sum(axis=0)
            self.freed[own] = np.where(figures[5, own] > 0, freed / self.followed[own], 1.0)

    @staticmethod
    def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
        """What is taken from counts of 0, 1, 2 and 3 or more, if so many have a count of 1 to 4."""
        if not (n1 and n2 and n3):
            return np.array([0.0, 0.5, 0.5, 0.5])
        y = n1 / (n1 + 2 * n2)
        return np.clip([0.0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                       [0.0, 0.1, 0.1, 0.1], [0.0, 0.9, 1.9, 2.9])

    def probability(self, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Of each second word after the first, for pairs that were counted ``n`` times."""
        seen = n - self.discounts[self.language[first], np.minimum(n, 3)]
        return seen / self.followed[first] + self.freed[first] * self.usual[second]

    def surprisal(self, first: np.ndarray, second: np.ndarray, n: np.ndarray) -> np.ndarray:
        """In steps of 1/_STEPS bit."""
        return np.rint(_STEPS * (np.log2(self.sharing[second]) - np.log2(self.probability(first, second, n))))


def fit(docs: DataFrame) -> KneserNey:
    """The model of all texts of ``docs`` (lang, text); figures of at most _WORDS words and the
    languages' unknown ones reach the Spark driver."""
    known, n = frequent_words(docs)
    return KneserNey(known, n, pair_figures(docs, known))


def _repeats(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes within texts: (equal to an earlier one, found at least twice)."""
    order = np.lexsort((hashes, texts))
    same = (hashes[order][1:] == hashes[order][:-1]) & (texts[order][1:] == texts[order][:-1])
    later, twice = np.zeros((2, len(hashes)), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return later, twice


def text_figures(chunk: Chunk, found: Spans) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of every text of a chunk with the words ``found``."""
    text = found.text_index()
    count = len(chunk.offsets) - 1
    covered = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(covered, found.starts, 1)
    np.add.at(covered, found.ends, -1)
    in_word = np.cumsum(covered[:-1]) > 0
    whole = lines(chunk)
    letters = np.concatenate([[0], np.cumsum(in_word)])
    filled = letters[whole.ends] > letters[whole.starts]
    line_text = whole.text_index()[filled]
    again, _ = _repeats(line_text, whole.hashes[filled])
    hashes, at = ngrams(found, 5)
    _, twice = _repeats(text[at], hashes)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, at[twice], 1)
    np.add.at(edges, at[twice] + 5, -1)
    return {
        "n_words": np.diff(found.first_of_text),
        "word_chars": chunk.per_text(in_word & ((chunk.data & 0xC0) != 0x80)),
        "n_symbols": chunk.per_text(np.isin(chunk.data, list(b"#*$%&|<>"))),
        "n_dup_lines": np.bincount(line_text[again], minlength=count),
        "n_repeat_words": np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=count),
    }


_FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _blocks(shared, shares: int, columns: pa.Schema):
    """Rows (share, block, pairs, times, texts, n) with the pairs of a block of documents, and one row
    per block with the documents' own ``columns``."""
    schema = pa.schema({"share": pa.int32(), "block": pa.int64(), "pairs": pa.binary(), "times": pa.binary(),
                        "texts": pa.binary(), "n": pa.binary(), "documents": pa.binary()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(pairs: np.ndarray, texts: np.ndarray, n: np.ndarray) -> dict[str, bytes]:
            first, times = _runs(pairs)
            return {"pairs": _shrink(np.diff(pairs[first], prepend=np.uint64(0))), "times": _shrink(times),
                    "texts": _shrink(_steps(pairs, texts)), "n": _shrink(n)}

        def packed() -> pa.RecordBatch:
            pairs, texts = (np.concatenate(column) for column in zip(*parts))
            order = np.lexsort((texts, pairs))
            pairs, texts = pairs[order], texts[order]
            new = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (texts[1:] != texts[:-1])])[:len(pairs)])
            n, pairs, texts = np.diff(np.append(new, len(pairs))), pairs[new], texts[new].astype(np.uint32)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, columns, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for rows in documents:
                    stream.write_batch(rows)
            block = (TaskContext.get().partitionId() << 32) + number
            return pa.RecordBatch.from_pylist(
                [{"share": number % shares, "block": block, "documents": sink.getvalue().to_pybytes()},
                 *[{"share": share, "block": block, **sent(pairs[at], texts[at], n[at])}
                   for share, at in _shares(pairs, 2 * _number_bits(shared.value.known), shares)]],
                schema)

        parts, documents, size, texts, number = [], [], 0, 0, 0
        for batch in batches:
            for chunk, found, keys in _texts(batch):
                pairs, text = _pairs(found, keys, shared.value.known)
                parts.append((pairs, text + texts))
                figures = text_figures(chunk, found)
                count = len(chunk.offsets) - 1
                rows = batch.slice(chunk.first, count)
                documents.append(pa.record_batch(
                    [rows.column("doc_id"), rows.column("lang"), *[pa.array(figures[c], pa.int64()) for c in _FIGURES],
                     pa.array(np.diff(chunk.offsets), pa.int64())], schema=columns))
                size, texts = size + len(pairs), texts + count
                if size >= _BLOCK_WORDS:
                    yield packed()
                    parts, documents, size, texts, number = [], [], 0, 0, number + 1
        if documents:
            yield packed()
    return run


def _block_sums(shared):
    """The surprisal of each text of a block, summed over the pairs of one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, sums = shared.value, {}
        number_bits = _number_bits(model.known)
        for _, rows in _by_share(batches):
            parts = []
            for row in rows:
                if row["documents"] is not None:
                    yield pa.record_batch({"block": pa.array([row["block"]], pa.int64()), "sums": pa.array([None], pa.binary()),
                                           "documents": pa.array([row["documents"]], pa.binary())})
                else:
                    pairs = np.repeat(np.cumsum(_restore(row["pairs"], np.uint64)), _restore(row["times"], np.int64))
                    texts = _from_steps(pairs, _restore(row["texts"], np.uint32))
                    parts.append((row["block"], pairs, texts, _restore(row["n"], np.int64)))
            if not parts:
                continue
            found, total = _add_up([(pairs, n) for _, pairs, _, n in parts])
            for block, pairs, texts, n in parts:
                others = total[np.searchsorted(found, pairs)] - n
                bits = model.surprisal(*_both(_gather(pairs, 2 * number_bits), number_bits), others)
                own = np.bincount(texts, bits * n).astype(np.int64)
                before = sums.get(block, own[:0])
                longer, shorter = (own, before) if len(own) > len(before) else (before, own)
                longer[:len(shorter)] += shorter
                sums[block] = longer
        for block, own in sums.items():
            yield pa.record_batch({"block": pa.array([block], pa.int64()), "sums": pa.array([_shrink(own)], pa.binary()),
                                   "documents": pa.array([None], pa.binary())})
    return run


def _with_surprisal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block with the mean surprisal of their words, in bits."""
    for _, rows in groupby((row for batch in batches for row in batch.to_pylist()), itemgetter("block")):
        documents = pa.ipc.open_stream(next(rows)["documents"]).read_all().combine_chunks()
        bits = np.zeros(len(documents))
        for row in rows:
            own = _restore(row["sums"], np.int64)
            bits[:len(own)] += own
        pairs = documents["n_words"].to_numpy() - 1
        mean = pa.array(bits / _STEPS / np.maximum(pairs, 1), mask=pairs < 1)
        yield from documents.append_column("surprisal", mean).to_batches()


def measure(docs: DataFrame, model: KneserNey) -> DataFrame:
    """doc_id, lang, text figures, length in bytes and mean surprisal of the words, by a
    ``model`` that was fitted to ``docs``."""
    spark = docs.sparkSession
    shared, tasks = spark.sparkContext.broadcast(model), default_parallelism(spark)
    shares = tasks * -(-max(model.pairs, 1) // (tasks * _SHARE_PAIRS))
    names = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, {', '.join(c + ' long' for c in _FIGURES)}, n long"
    columns = pa.schema([("doc_id", to_arrow_type(docs.schema["doc_id"].dataType)), ("lang", pa.string()),
                         *[(name, pa.int64()) for name in (*_FIGURES, "n")]])
    return (docs.select("doc_id", "lang", "text")
            .mapInArrow(_blocks(shared, shares, columns),
                        "share int, block long, pairs binary, times binary, texts binary, n binary, documents binary")
            .repartitionById(tasks, "share").sortWithinPartitions("share")
            .mapInArrow(_block_sums(shared), "block long, sums binary, documents binary")
            .repartition(tasks, "block").sortWithinPartitions("block", F.col("documents").isNull())
            .mapInArrow(_with_surprisal, f"{names}, surprisal double"))


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its figures, ``base_failed`` and ``kept``.

    ``base_failed``: under MIN_WORDS words, or more than MAX_REPEATED of the words lie in
    5-word runs that the text repeats. ``kept``: not failed, and the surprisal lies in the
    band of the document's language and length, which has a lower and an upper limit. Bands reject the share REJECTED of the documents
    that did not fail, rounded down. ``docs`` has doc_id, lang and text; other columns are
    ignored. A null text is empty and fails; a null language has bands of its own; repeated rows
    are judged alike.
    """
    measured = checkpoint(measure(docs, fit(docs)).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
        .withColumn("length", F.floor(F.log2(F.greatest("n", F.lit(1))))))
    sound = measured.where(~F.col("base_failed"))

    def join_band(rows: DataFrame, figures: DataFrame) -> DataFrame:
        figures = figures.withColumnsRenamed({"lang": "of_lang", "length": "of_length"})
        same = F.col("lang").eqNullSafe(F.col("of_lang")) & (F.col("length") == F.col("of_length"))
        return rows.join(figures, same, "left").drop("of_lang", "of_length")

    # Copies are easy to predict, so surprisal spreads further below the median than above it.
    quartiles = sound.groupBy("lang", "length").agg(
        F.percentile_approx("surprisal", [0.25, 0.5, 0.75], 10_000).alias("quartiles"))
    low, median, high = (F.col("quartiles")[k] for k in range(3))
    off = F.when(F.col("surprisal") < median, (median - F.col("surprisal")) / F.greatest(median - low, F.lit(1 / _STEPS))
                 ).otherwise((F.col("surprisal") - median) / F.greatest(high - median, F.lit(1 / _STEPS)))
    reaches = join_band(sound, quartiles).groupBy("lang", "length").agg(
        F.percentile_approx(off, 1 - REJECTED, 10_000).alias("reach"), F.first("quartiles").alias("quartiles"))
    return (join_band(measured, reaches)
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(off <= F.col("reach"), F.lit(True)))
            .select("doc_id", *_FIGURES, "base_failed", "kept", F.pow(2.0, "surprisal").alias("perplexity")))
