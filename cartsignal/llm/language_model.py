"""A word language model in an Elias-Fano trie.

The first level of the trie holds every word of the training texts, with its exact count;
the second, every word's successors; the third, every word pair's. The trie is cut into
segments by the first words' hashes, each built by one task and written to one file in the
shared folder. Larger texts make more segments, not larger ones: a histogram of the hashes tells
where to cut, and the successors of a very frequent word are dealt over several segments. A successor is coded relative to its context: the context's place in the level
above, then 32 bits of the word's hash. These codes increase, so their high bits serve as the
pointers from contexts to successors. Probabilities are smoothed by absolute discounting, each
level by the one above, and kept in 8 bits.
Scoring tasks map the files, so executors share one copy and load only the pages they use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.elias_fano import EliasFano, map_arrays, write_arrays
from cartsignal.llm.labelled import held_out
from cartsignal.llm.words import text_slices, words
from cartsignal.session import store_path

SEGMENTS = 64                # at least
SEGMENT_TOKENS = 8_000_000   # about the most that one task merges
SLOTS = 1 << 16              # bars of the histogram of hashes
DISCOUNT = 0.75
FLUSH_TOKENS = 3_000_000     # tokens that a task counts before it passes the counts on
SCORE_BYTES = 2 << 20
START, END = np.uint64(0x5354415254), np.uint64(0x454E44)
U = np.uint64


def token_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each token's context and of the token, and each text's first token.

    A text's tokens are its words (A-Z lower-cased), then one end; the first one's context is START.
    """
    found = words(texts)
    rows = np.arange(len(found.first) - 1)
    first = found.first + np.arange(len(found.first))
    token = np.full(first[-1], END)
    token[np.arange(len(found.hash)) + found.text] = found.hash
    context = np.concatenate([token[-1:], token[:-1]])
    context[first[rows]] = START
    return context, token, first


def slot_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> U(48)).astype(np.int64)


class Cuts(NamedTuple):
    """Ranges of slots, and over how many segments the successors of each range's words are dealt."""

    start: np.ndarray       # first slot of each range
    parts: np.ndarray

    @staticmethod
    def of(histogram: np.ndarray, most: int) -> Cuts:
        """Halve even ranges until none holds more than `most` tokens; a single slot that does gets several parts."""
        below = np.concatenate([[0], np.cumsum(histogram)])
        start, width = np.arange(SEGMENTS) * (SLOTS // SEGMENTS), SLOTS // SEGMENTS
        widths = np.full(SEGMENTS, width)
        while width > 1:
            halved = (widths == width) & (below[start + widths] - below[start] > most)
            width //= 2
            widths[halved] = width
            start, widths = np.concatenate([start, start[halved] + width]), np.concatenate([widths, widths[halved]])
        order = np.argsort(start)
        start, widths = start[order], widths[order]
        return Cuts(start, np.maximum(1, -(-(below[start + widths] - below[start]) // most)))

    def segments(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The segment that holds each pair."""
        at = np.searchsorted(self.start, slot_of(contexts), side="right") - 1
        return (np.cumsum(self.parts) - self.parts)[at] + self.part(tokens, self.parts[at])

    @staticmethod
    def part(tokens: np.ndarray, parts: np.ndarray | int) -> np.ndarray:
        return (tokens >> U(32)).astype(np.int64) % parts

    def bounds(self, names: np.ndarray) -> np.ndarray:
        """Where each range begins among sorted hashes, and the end."""
        return np.searchsorted(slot_of(names), np.append(self.start, SLOTS))


def context_histogram(docs: DataFrame) -> np.ndarray:
    """How many tokens have a context in each slot."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for part in text_slices(batches):
            found = words(part.column("text"))
            total += np.bincount(slot_of(found.hash), minlength=SLOTS)
            total[slot_of(START)] += part.num_rows
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "tokens"])

    rows = docs.select("text").mapInArrow(count, "slot long, tokens long").groupBy("slot").agg(F.sum("tokens")).collect()    # SLOTS at most
    histogram = np.zeros(SLOTS, np.int64)
    for slot, tokens in rows:
        histogram[slot] = tokens
    return histogram


def count_triples(docs: DataFrame, cuts: Cuts) -> DataFrame:
    """Counts of all (context, token, next token) triples, packed by segment of the pair.

    The end of a text is followed by another end, so that every pair is in some triple.
    Rows hold sorted contexts, how many pairs each has, the pairs' tokens (low 32 bits), how many
    triples each pair has, the triples' last tokens, and the counts, as bytes: few rows,
    whatever the number of triples.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in text_slices(batches):
            _, token, _ = token_pairs(part.column("text"))
            held.append(token)
            size += len(token)
            if size >= FLUSH_TOKENS:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list) -> pa.RecordBatch:
        # Contexts and next tokens are the neighbours, save at the ends of texts.
        names, place = np.unique(np.concatenate([*held, [START, END]]), return_inverse=True)
        (start, end), place = place[-2:], place[:-2]
        before, after = np.append(start, place[:-1]), np.append(place[1:], end)
        before[1:][place[:-1] == end] = start
        after[place == end] = end
        before *= len(names)
        before += place
        pairs, triples = np.unique(before, return_inverse=True)
        del before, place
        triples *= len(names)
        triples += after
        del after
        triples, counts = np.unique(triples, return_counts=True)
        owner, after = triples // len(names), low_bits(names[triples % len(names)])
        context, token = names[pairs // len(names)], names[pairs % len(names)]
        sizes = np.bincount(owner, minlength=len(pairs)).astype(np.uint32)
        segment = cuts.segments(context, token)
        if cuts.parts.max() > 1:
            order, triple_order = np.argsort(segment, kind="stable"), np.argsort(segment[owner], kind="stable")
            context, token, sizes, segment = context[order], token[order], sizes[order], segment[order]
            after, counts = after[triple_order], counts[triple_order]
        token = low_bits(token)
        bounds = np.searchsorted(segment, np.arange(cuts.parts.sum() + 1))
        triple_bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[bounds]
        rows = []
        for s in np.flatnonzero(np.diff(bounds)):
            part, triple_part = slice(bounds[s], bounds[s + 1]), slice(triple_bounds[s], triple_bounds[s + 1])
            own, successors = np.unique(context[part], return_counts=True)
            rows.append((int(s), own.tobytes(), successors.astype(np.uint32).tobytes(), token[part].tobytes(), sizes[part].tobytes(),
                         after[triple_part].tobytes(), counts[triple_part].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                          ["segment", "contexts", "successors", "tokens", "followers", "last_tokens", "counts"])

    return docs.select("text").mapInArrow(
        count, "segment long, contexts binary, successors binary, tokens binary, followers binary, last_tokens binary, counts binary")


def low_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes & U(0xFFFFFFFF)).astype(np.uint32)


def summed(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes in order, their summed counts, and each code's index among them."""
    codes, place = np.unique(codes, return_inverse=True)
    return codes, np.bincount(place, counts, len(codes)).astype(np.int64), place


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """8-bit codes of positive values, even in the logarithm, and the value of each code."""
    logs = np.log(values) if len(values) else np.zeros(1)
    low, high = float(logs.min()), float(logs.max())
    codes = np.round((logs - low) / max(high - low, 1e-9) * 255).astype(np.uint8)
    return codes[:len(values)], np.exp(low + np.arange(256) / 255 * max(high - low, 1e-9))


def discounted(counts: np.ndarray, owner: np.ndarray, totals: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Each successor's share of its context's count, and what each context leaves to the level above."""
    share, share_values = quantised((counts - DISCOUNT) / totals[owner])
    backoff, backoff_values = quantised(np.where(totals > 0, DISCOUNT * np.bincount(owner, minlength=len(totals)) / np.maximum(totals, 1), 1))
    return {name + "share": share, name + "share_values": share_values, name + "backoff": backoff, name + "backoff_values": backoff_values}


def build_segment(table: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Merge packed counts into one segment of the trie; returns its contexts, and the arrays to keep."""
    column = lambda name, kind: np.concatenate([np.frombuffer(b, kind) for b in table[name].to_pylist()])
    followers, counts = column("followers", np.uint32), column("counts", np.uint32)
    own, rank = np.unique(column("contexts", U), return_inverse=True)
    codes = (np.repeat(rank, column("successors", np.uint32)).astype(U) << U(32)) | column("tokens", np.uint32)
    first = np.concatenate([[0], np.cumsum(followers, dtype=np.int64)])[:-1]
    codes, pair_counts, pair = summed(codes, np.add.reduceat(counts.astype(np.int64), first))
    rank = (codes >> U(32)).astype(np.int64)
    totals = np.bincount(rank, pair_counts, len(own))
    # Nothing follows the end of a text.
    inner = np.repeat((codes & U(0xFFFFFFFF))[pair] != END & U(0xFFFFFFFF), followers)
    triples = (np.repeat(pair, followers)[inner].astype(U) << U(32)) | column("last_tokens", np.uint32)[inner]
    triples, counts, _ = summed(triples, counts[inner])
    owner = (triples >> U(32)).astype(np.int64)
    return own, {**EliasFano.encode(own, "word_"), **EliasFano.encode(codes, "next_"), **EliasFano.encode(triples, "third_"),
                 "count": totals.astype(np.int64), **discounted(pair_counts, rank, totals, ""),
                 **discounted(counts, owner, np.bincount(owner, counts, len(codes)), "third_")}


class Model(NamedTuple):
    """Files of the trie by segment, and the numbers of training tokens and of distinct ones."""

    cuts: Cuts
    files: dict[int, str]
    tokens: int
    distinct: int


def train(docs: DataFrame, segment_tokens: int = SEGMENT_TOKENS) -> Model:
    """Count the texts' token triples and write the trie's segments to the shared folder."""
    cuts = Cuts.of(context_histogram(docs), segment_tokens)
    shared = np.repeat(cuts.parts > 1, cuts.parts)
    folder = store_path(docs.sparkSession, "language_model", uuid.uuid4().hex)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"

    def build(table: pa.Table) -> pa.Table:
        own, arrays = build_segment(table)
        path = f"{folder}/{uuid.uuid4().hex}"       # a repeated task writes a file of its own
        write_arrays(path, arrays)
        # Words of one slot may be in several segments, so those are named, not counted.
        split = shared[table["segment"][0].as_py()]
        return pa.table({"segment": table["segment"][:1], "path": [path], "tokens": [int(arrays["count"].sum())],
                         "distinct": [0 if split else len(own)], "split": [own.tobytes() if split else b""]})

    rows = count_triples(docs, cuts).groupBy("segment").applyInArrow(
        build, "segment long, path string, tokens long, distinct long, split binary").collect()       # one row a segment
    split = np.unique(np.frombuffer(b"".join(r["split"] for r in rows), U))
    # Every text has one START and one end, so contexts are as many, and as many different ones, as tokens.
    return Model(cuts, {r["segment"]: r["path"] for r in rows}, sum(r["tokens"] for r in rows),
                 sum(r["distinct"] for r in rows) + len(split))


class Scorer:
    """Looks up tokens in a model's mapped files."""

    def __init__(self, model: Model):
        self.model = model
        self.segments = {s: map_arrays(path) for s, path in model.files.items()}
        self.words = {s: EliasFano(a, "word_") for s, a in self.segments.items()}
        self.next = {s: EliasFano(a, "next_") for s, a in self.segments.items()}
        self.third = {s: EliasFano(a, "third_") for s, a in self.segments.items()}
        # The range, the part of it and the number of its parts, of every segment.
        parts = model.cuts.parts
        owner = np.repeat(np.arange(len(parts)), parts)
        places = zip(owner.tolist(), (np.arange(len(owner)) - (np.cumsum(parts) - parts)[owner]).tolist(), parts[owner].tolist())
        self.places = {s: place for s, place in enumerate(places) if s in self.segments}

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Of each text: tokens, known tokens, add-one unigram score and model score, both log10."""
        context, token, first = token_pairs(texts)
        names, place = np.unique(np.concatenate([[START, END], token]), return_inverse=True)
        start, end = place[0], place[1]
        token_at = place[2:]
        context_at = np.concatenate([[0], token_at[:-1]])
        context_at[first[:-1]] = start
        count, left_over, ranks = np.zeros(len(names), np.int64), np.zeros(len(names)), {}
        bounds = self.model.cuts.bounds(names)
        for s, (r, _, _) in self.places.items():
            part, arrays = slice(bounds[r], bounds[r + 1]), self.segments[s]
            ranks[s] = at = self.words[s].find(names[part])
            known = np.flatnonzero(at >= 0)
            held = arrays["count"][at[known]]
            count[part][known] += held
            left_over[part][known] += held * arrays["backoff_values"][arrays["backoff"][at[known]]]
        backoff = np.where(count > 0, left_over / np.maximum(count, 1), 1)
        count[end] = count[start]
        base = (count + 1) / (self.model.tokens + self.model.distinct + 1)

        pairs, pair_at = np.unique(context_at * len(names) + token_at, return_inverse=True)
        left, right = pairs // len(names), pairs % len(names)
        share, pair_rank, pair_backoff = np.zeros(len(pairs)), np.full(len(pairs), -1), np.ones(len(pairs))
        cuts = np.searchsorted(left, bounds)
        for s, (r, p, parts) in self.places.items():
            asked, arrays = np.arange(cuts[r], cuts[r + 1]), self.segments[s]
            if parts > 1:
                asked = asked[Cuts.part(names[right[asked]], parts) == p]
            rank = ranks[s][left[asked] - bounds[r]]
            asked, rank = asked[rank >= 0], rank[rank >= 0]
            at = self.next[s].find((rank.astype(U) << U(32)) | (names[right[asked]] & U(0xFFFFFFFF)))
            asked, rank, at = asked[at >= 0], rank[at >= 0], at[at >= 0]
            share[asked], pair_rank[asked] = arrays["share_values"][arrays["share"][at]], at
            if parts > 1:       # the segment's shares are of what it holds of the context
                share[asked] *= arrays["count"][rank] / count[left[asked]]
            pair_backoff[asked] = arrays["third_backoff_values"][arrays["third_backoff"][at]]
        chance = (share + backoff[left] * base[right])[pair_at]

        # All tokens but the first of each text have a pair before them.
        later = np.ones(len(token), bool)
        later[first[:-1]] = False
        later = np.flatnonzero(later)
        later = later[pair_rank[pair_at[later - 1]] >= 0]
        triples, triple_at = np.unique(pair_at[later - 1] * len(names) + token_at[later], return_inverse=True)
        before, last = triples // len(names), triples % len(names)
        share = np.zeros(len(triples))
        cuts = np.searchsorted(before, cuts)
        codes = (pair_rank[before].astype(U) << U(32)) | (names[last] & U(0xFFFFFFFF))
        for s, (r, p, parts) in self.places.items():
            asked, arrays = np.arange(cuts[r], cuts[r + 1]), self.segments[s]
            if parts > 1:
                asked = asked[Cuts.part(names[right[before[asked]]], parts) == p]
            at = self.third[s].find(codes[asked])
            asked, at = asked[at >= 0], at[at >= 0]
            share[asked] = arrays["third_share_values"][arrays["third_share"][at]]
        chance[later] = share[triple_at] + pair_backoff[pair_at[later - 1]] * chance[later]
        total = lambda values: np.add.reduceat(values, first[:-1])
        return np.diff(first), total((count[token_at] > 0).astype(np.int64)), total(np.log10(base)[token_at]), total(np.log10(chance))


def language_model_scores(docs: DataFrame, modulo: int = 7, remainder: int = 2,
                          segment_tokens: int = SEGMENT_TOKENS) -> DataFrame:
    """Score every text with a model learned from the texts that are not held out.

    Held out are documents whose crc32(doc_id as text) modulo `modulo` is `remainder`; rows
    without doc_id are neither held out nor learned from.

    Returns for each input row doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens (all training tokens), base_score (log10 probability under add-one unigrams)
    and score (the model's log10 probability). Null and empty texts hold one token, the end.
    With nothing to learn from, both scores give every token the chance 1.
    A task merges the counts of about `segment_tokens` tokens at most.
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", held_out("doc_id", modulo, remainder).alias("held_out"))
    model = train(marked.filter("not held_out and doc_id is not null"), segment_tokens)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for part in text_slices(batches, limit=SCORE_BYTES):
            tokens, known, base, own = scorer.score(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(tokens), pa.array(known),
                 pa.array(np.full(len(tokens), model.tokens)), pa.array(base), pa.array(own)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return marked.select("doc_id", "held_out", "text").mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
