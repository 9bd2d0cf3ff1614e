"""Language identification by a linear-chain conditional random field.

Every word of a text gets a language. What speaks for a language in a word are its
beginning and end, its runs of three bytes, and the word itself; what speaks for it
around the word is learned as transitions between neighbours' languages. The forward
and backward passes give each word's chances. Neighbours with the same likeliest language
form a run, so a text that switches languages shows where; its main language follows
from all its runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.labelled import held_out, training_labels_of_each
from cartsignal.llm.words import Words, prefix_hash, span_hash, text_bytes, text_slices, words

BUCKETS = 1 << 17           # of hashed features
RUN = 48                    # words that one chain holds; longer texts are several chains
MOST_LABELS = 1_000         # documents of each language that a fit uses at most
MOST_CHAINS = 16            # chains that it uses of each, spread over the text
MOST_BYTES = 4_000          # of such a chain; longer ones are left out
BATCH, STEPS, RATE = 64, 400, 0.3
RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("lang", pa.string()), ("chance", pa.float64())]))


def word_features(found: Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets of some words, flat, and the index of each word's first feature."""
    sums = prefix_hash(found.data)
    start, end = found.start[at], found.end[at]
    length = end - start
    spans = [(start, np.minimum(start + k, end), k) for k in (2, 3)] + [(np.maximum(end - k, start), end, k + 2) for k in (2, 3)]
    spans.append((start, end, 6))
    inner = np.maximum(length - 2, 0)
    first = np.concatenate([[0], np.cumsum(inner)])
    gram = np.arange(first[-1]) - np.repeat(first[:-1], inner) + np.repeat(start, inner)
    owner = np.concatenate([np.tile(np.arange(len(at)), len(spans)), np.repeat(np.arange(len(at)), inner)])
    value = np.concatenate([span_hash(sums, a, b) * np.uint64(2 * kind + 1) for a, b, kind in spans] + [span_hash(sums, gram, gram + 3)])
    order = np.argsort(owner, kind="stable")
    counts = len(spans) + inner
    return (value[order] >> np.uint64(47)).astype(np.int64), np.concatenate([[0], np.cumsum(counts)])


def chances(emission: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's label chances, and the expected number of moves between labels.

    `emission` is chains x words x labels, `inside` marks the words that exist (the first
    ones of each chain), `moves` scores a label after another.
    """
    local, step = np.exp(emission - emission.max(axis=2, keepdims=True)), np.exp(moves - moves.max())
    forward, backward = np.zeros_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        now = forward[:, t - 1] @ step * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        now = (backward[:, t + 1] * local[:, t + 1]) @ step.T
        backward[:, t] = np.where(inside[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    pair = forward[:, :-1, :, None] * step * (local * backward)[:, 1:, None, :]
    pair /= pair.sum(axis=(2, 3), keepdims=True)
    return chance, (pair * inside[:, 1:, None, None]).sum(axis=(0, 1))


class LanguageModel(NamedTuple):
    """Languages, weights of features by language, and scores of a language after another."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def runs(self, texts: pa.Array) -> pa.Array:
        """Each text's runs of words in one language, as lists of RUNS structs."""
        found = words(texts, letters=True)
        if not self.languages or not len(found.hash):
            return pa.array([[]] * len(texts), RUNS)
        _, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
        buckets, starts = word_features(found, first)
        emission = np.add.reduceat(self.weights[buckets], starts[:-1])[place]
        counts = np.diff(found.first)
        chains = -(-counts // RUN)
        chain = np.repeat(np.cumsum(chains) - chains, counts)
        within = np.arange(len(place)) - np.repeat(found.first[:-1], counts)
        chain, slot = chain + within // RUN, within % RUN
        grid, inside = np.zeros((chains.sum(), RUN, len(self.languages))), np.zeros((chains.sum(), RUN), bool)
        grid[chain, slot], inside[chain, slot] = emission, True
        chance = chances(grid, inside, self.moves)[0][chain, slot]
        best = chance.argmax(axis=1)

        # Words without ASCII letters may be all signs, such as dashes.
        rows, spoken = np.flatnonzero(counts), counts > 0
        letters = np.concatenate([[0], np.cumsum(found.data < 128)])
        plain = letters[found.end] - letters[found.start]
        for row in rows[np.add.reduceat(plain, found.first[rows]) == 0]:
            spoken[row] = any(c.isalpha() for c in texts[int(row)].as_py())

        text = found.text
        opens = np.flatnonzero(np.concatenate([[True], (best[1:] != best[:-1]) | (text[1:] != text[:-1])]))
        size = np.diff(np.append(opens, len(best)))
        mean = np.add.reduceat(chance[np.arange(len(best)), best], opens) / size
        # Places count characters: every byte but those that continue one.
        characters = np.concatenate([[0], np.cumsum((found.data & 0xC0) != 0x80)])
        origin = characters[text_bytes(texts)[1][:-1]][text[opens]]
        start, end = characters[found.start[opens]] - origin, characters[found.end[opens + size - 1]] - origin
        kept = spoken[text[opens]]
        fields = [pa.array(start[kept], pa.int32()), pa.array(end[kept], pa.int32()), pa.array(size[kept], pa.int32()),
                  pa.array(self.languages, pa.string()).take(pa.array(best[opens][kept])), pa.array(np.clip(mean[kept], 0, 1))]
        bounds = np.searchsorted(text[opens][kept], np.arange(len(texts) + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, fields=list(RUNS.value_type)))


def fit_language_model(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Fit the field on labelled texts by stochastic gradient steps.

    A text's words carry its label. Half of the training chains are spliced from two texts,
    so that changes of language are seen.
    """
    languages = sorted(set(labels))
    found = words(texts, letters=True)
    count = len(languages)
    weights, moves = np.zeros((BUCKETS, count)), np.zeros((count, count))
    starts = np.concatenate([np.arange(a, b, RUN) for a, b in zip(found.first[:-1], found.first[1:])] or [np.zeros(0, int)]).astype(int)
    if not len(starts):
        return LanguageModel(languages, weights, moves)
    label = np.searchsorted(languages, labels)[found.text]
    stop = found.first[1:][found.text[starts]]
    _, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
    buckets, bounds = word_features(found, first)
    weight_power, move_power = np.full(weights.shape, 1e-6), np.full(moves.shape, 1e-6)
    draw = np.random.default_rng(1)
    for _ in range(STEPS):
        rows = draw.integers(0, len(starts), BATCH)
        at = starts[rows][:, None] + np.arange(RUN)
        inside = at < stop[rows][:, None]
        at = np.minimum(at, stop[rows][:, None] - 1)
        spliced, cut = np.flatnonzero(draw.random(BATCH) < 0.5), draw.integers(1, RUN, BATCH)
        spliced = spliced[inside[spliced].all(axis=1) & inside[spliced[::-1]].all(axis=1)]
        other = at[spliced[::-1]]
        at[spliced] = np.where(np.arange(RUN) < cut[spliced, None], at[spliced], other)
        seen, seat = np.unique(place[at], return_inverse=True)
        size = bounds[seen + 1] - bounds[seen]
        offset = np.cumsum(size) - size
        feature = buckets[np.arange(size.sum()) - np.repeat(offset, size) + np.repeat(bounds[seen], size)]
        emission = np.add.reduceat(weights[feature], offset)[seat.reshape(at.shape)]
        chance, moved = chances(emission, inside, moves)
        target = label[at]
        error = (np.eye(count)[target] - chance) * inside[:, :, None]
        by_word = np.stack([np.bincount(seat.ravel(), error[:, :, k].ravel(), len(seen)) for k in range(count)], axis=1)
        touched, slot = np.unique(feature, return_inverse=True)
        spread = np.repeat(by_word, size, axis=0)
        slope = np.stack([np.bincount(slot, spread[:, k], len(touched)) for k in range(count)], axis=1)
        weight_power[touched] += slope ** 2
        weights[touched] += RATE * slope / np.sqrt(weight_power[touched])
        real = np.bincount((target[:, :-1] * count + target[:, 1:])[inside[:, 1:]], minlength=count * count).reshape(count, count)
        move_power += (real - moved) ** 2
        moves += RATE * (real - moved) / np.sqrt(move_power)
    return LanguageModel(languages, weights, moves)


def training_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut labelled texts into chains of RUN words, and keep a bounded number of each text's."""
    for part in text_slices(batches):
        found = words(part.column("text"), letters=True)
        data, rows = found.data.tobytes(), []
        for text, (low, high) in enumerate(zip(found.first[:-1], found.first[1:])):
            count = -(-(high - low) // RUN)
            for chain in np.unique(np.linspace(0, count - 1, min(count, MOST_CHAINS)).astype(int)):
                start, end = found.start[low + chain * RUN], found.end[min(low + (chain + 1) * RUN, high) - 1]
                if end - start <= MOST_BYTES:
                    rows.append((text, chain, data[start:end].decode()))
        at, chains, texts = zip(*rows) if rows else ((), (), ())
        at = pa.array(at, pa.int64())
        yield pa.RecordBatch.from_arrays([part.column("doc_id").take(at), pa.array(chains, pa.int64()), pa.array(texts, pa.string()),
                                          part.column("label").take(at)], ["doc_id", "chain", "text", "label"])


def language_runs(docs: DataFrame, modulo: int = 4, remainder: int = 2) -> DataFrame:
    """Find where every text is in which language.

    Learns from the text and lang of documents whose lang is not null and whose crc32(doc_id as
    text) modulo `modulo` is not `remainder`: for each language, at most MOST_LABELS documents drawn
    by a hash of doc_id, and at most MOST_CHAINS pieces of each, so rare languages are learned too.

    Returns for each input row doc_id, held_out (that remainder) and runs: in order, the longest
    runs of words whose likeliest language is the same, each with start and end (characters
    before the run's first and up to its last letter), words (how many), lang, and chance (the
    language's mean chance over these words). Texts that are null or have no letter have no
    runs, nor has any text if there is nothing to learn from.
    """
    known = training_labels_of_each(docs, "lang", modulo, remainder, MOST_LABELS)
    seen = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(known), "doc_id")     # MOST_LABELS rows a language at most
    seen = seen.mapInArrow(training_chains, "doc_id long, chain long, text string, label string").orderBy("doc_id", "chain", "text").toArrow()
    texts = pa.concat_arrays(seen["text"].chunks) if seen.num_rows else pa.array([], pa.string())
    model = docs.sparkSession.sparkContext.broadcast(fit_language_model(texts, seen["label"].to_pylist()))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), model.value.runs(part.column("text"))], ["doc_id", "runs"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, runs array<struct<start int, end int, words int, lang string, chance double>>")
    return found.select("doc_id", held_out("doc_id", modulo, remainder).alias("held_out"), "runs")


def language_predictions(docs: DataFrame, modulo: int = 4, remainder: int = 2) -> DataFrame:
    """Predict the main language of every text from its language_runs.

    Returns for each input row doc_id, held_out, lang_pred (the language whose runs have the
    greatest sum of chances over their words; 'und' if there are no runs) and score (that sum
    by the number of all words, 0 to 1).
    """
    weight = lambda lang: F.aggregate("runs", F.lit(0.0), lambda total, r: total + F.when(r["lang"] == lang, r["words"] * r["chance"]).otherwise(0.0))
    best = F.array_max(F.transform(F.array_distinct("runs.lang"), lambda lang: F.struct(weight(lang).alias("weight"), lang.alias("lang"))))
    size = F.aggregate("runs", F.lit(0).cast("long"), lambda total, r: total + r["words"])
    found = language_runs(docs, modulo, remainder).select("doc_id", "held_out", best.alias("best"), size.alias("size"))
    return found.select("doc_id", "held_out", F.coalesce("best.lang", F.lit("und")).alias("lang_pred"),
                        F.when(F.col("size") > 0, F.least(F.col("best.weight") / F.col("size"), F.lit(1.0))).otherwise(0.0).alias("score"))
