"""Toxicity by a weighted grammar of clauses.

Words fall into classes: insults, threats, targets (the person addressed), negation and
reported speech. Small transducers read a clause's classes in order; each rewrites some of
them and hands them to the next, and they are composed into one machine:

* the insult transducer marks an insult as aimed if the clause has a target, before or after it;
* the threat transducer marks a threat as aimed if a target follows ("kill you"), or if it
  closes the clause and a target came before ("dich umbringen", "you I will kill");
* negation and reported speech lower what follows them;
* aimed insults and threats weigh in full, loose ones half, so "kill the process" scores little.

What lies ahead in a clause is told by a first machine that reads it backwards.

Insults are learned: the word beginnings and whole words that labelled toxic documents
use far more often than others. A logistic regression turns a document's clause scores
into a chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartsignal.llm.labelled import held_out, training_labels
from cartsignal.llm.words import Words, distinct, prefix_hash, span_hash, text_slices, words
from cartsignal.session import materialize

OTHER, INSULT, THREAT, CLOSING_THREAT, TARGET, NEGATION, REPORT, AIMED_INSULT, AIMED_THREAT = CLASSES = range(9)
# Words of the small closed classes, in English, German, French and Spanish.
CLOSED_CLASSES = {
    THREAT: "kill hurt destroy beat burn shoot töten umbringen verletzen tuer frapper brûler matar golpear quemar",
    TARGET: "you your yours du dich dein ihr euch tu toi ton vous votre tú ti usted ustedes",
    NEGATION: "not never neither isn aren nicht kein keine niemals jamais aucun nunca jamás tampoco",
    REPORT: "said says called quoted reported wrote sagte nannte zitierte schrieb disait appelait écrivait dijo llamó escribió",
}
THREAT_WEIGHT = 4.0         # of an aimed threat
LOOSE = 0.5                 # share of its weight that an insult or threat without a target keeps
STEM_BYTES = range(3, 11)   # lengths of word beginnings that may mark insults
LEAST_DOCUMENTS = 3         # toxic documents that use a marker
LEAST_WEIGHT = 2.5          # log odds of a marker, at least
MOST_MARKERS = 20_000       # the strongest are kept
MOST_LABELS = 20_000        # labelled documents that a fit uses at most

_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[[ord(c) for c in ".,;:!?|\n"]] = True


class Transducer(NamedTuple):
    """For each state and word class: the next state, the class written, and the factor put on the word's weight."""

    step: np.ndarray
    write: np.ndarray
    gain: np.ndarray


def after(cue: int | None, change: dict[int, int] | None = None, factor: dict[int, float] | None = None) -> Transducer:
    """Rewrites classes and scales their weights after a cue, up to the clause's end; without a cue, everywhere."""
    step, write, gain = np.zeros((2, len(CLASSES)), int), np.tile(CLASSES, (2, 1)), np.ones((2, len(CLASSES)))
    step[1] = 1
    if cue is not None:
        step[0, cue] = 1
    reach = slice(0 if cue is None else 1, 2)
    for kind, new in (change or {}).items():
        write[reach, kind] = new
    for kind, by in (factor or {}).items():
        gain[reach, kind] = by
    return Transducer(step, write, gain)


def composed(*chain: Transducer) -> Transducer:
    """One machine that does what the chain does, each transducer reading what the one before it writes."""
    a, *rest = chain
    for b in rest:
        step = a.step[:, None] * len(b.step) + b.step[:, a.write].swapaxes(0, 1)
        write, gain = b.write[:, a.write].swapaxes(0, 1), a.gain[:, None] * b.gain[:, a.write].swapaxes(0, 1)
        a = Transducer(*(table.reshape(-1, len(CLASSES)) for table in (step, write, gain)))
    return a


HARMFUL = (INSULT, THREAT, CLOSING_THREAT, AIMED_INSULT, AIMED_THREAT)
# Read backwards: a target lies ahead of the word.
BACKWARD = composed(after(TARGET, {INSULT: AIMED_INSULT}), after(TARGET, {THREAT: AIMED_THREAT, CLOSING_THREAT: AIMED_THREAT}))
FORWARD = composed(
    after(TARGET, {INSULT: AIMED_INSULT}),
    after(TARGET, {CLOSING_THREAT: AIMED_THREAT}),
    after(NEGATION, factor=dict.fromkeys(HARMFUL, 0.5)),
    after(REPORT, factor=dict.fromkeys(HARMFUL, 0.6)),
    after(None, factor=dict.fromkeys((INSULT, THREAT, CLOSING_THREAT), LOOSE)),
)


def transduce(machine: Transducer, kind: np.ndarray, first: np.ndarray, length: np.ndarray, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Classes written and factors given when the machine reads each clause, from `first` on for `length` words."""
    written, gain = kind.copy(), np.ones(len(kind))
    state, reading, place = np.zeros(len(first), int), np.flatnonzero(length), 0
    while len(reading):
        at = first[reading] + (length[reading] - 1 - place if back else place)
        now, seen = state[reading], kind[at]
        written[at], gain[at], state[reading] = machine.write[now, seen], machine.gain[now, seen], machine.step[now, seen]
        place += 1
        reading = reading[length[reading] > place]
    return written, gain


def marker_hashes(found: Words, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words' beginnings by length, then of the whole words, with the words they belong to."""
    sums = prefix_hash(found.data)
    start, end = found.start[at], found.end[at]
    for length in STEM_BYTES:
        long_enough = np.flatnonzero(end - start >= length)
        yield span_hash(sums, start[long_enough], start[long_enough] + length), long_enough
    yield ~found.hash[at], np.arange(len(at))


class Lexicon:
    """Weighs words: learned insults, and the closed classes."""

    def __init__(self, markers: np.ndarray, weights: np.ndarray):
        order = np.argsort(markers)
        self.markers, self.weights = markers[order], weights[order]
        closed = [(words(pa.array([text])).hash, kind) for kind, text in CLOSED_CLASSES.items()]
        names, kinds = np.concatenate([h for h, _ in closed]), np.repeat([k for _, k in closed], [len(h) for h, _ in closed])
        order = np.argsort(names)
        self.closed, self.kinds = names[order], kinds[order]

    def classes(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Class and weight of every word."""
        names, first, place = np.unique(found.hash, return_index=True, return_inverse=True)
        weight = np.zeros(len(names))
        if len(self.markers):
            for value, owner in marker_hashes(found, first):
                at = np.minimum(np.searchsorted(self.markers, value), len(self.markers) - 1)
                np.maximum.at(weight, owner, np.where(self.markers[at] == value, self.weights[at], 0))
        at = np.minimum(np.searchsorted(self.closed, names), len(self.closed) - 1)
        kind = np.where(self.closed[at] == names, self.kinds[at], OTHER)
        kind[weight > 0] = INSULT
        weight[kind == THREAT] = THREAT_WEIGHT
        return kind[place], weight[place]


def clause_scores(found: Words, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The text and the score of each clause that holds a word of some class."""
    kind, weight = lexicon.classes(found)
    told = np.flatnonzero(kind != OTHER)            # other words change no state
    if not len(told):
        return np.zeros(0, int), np.zeros(0)
    ends = np.cumsum(_CLAUSE_END[found.data])
    owner = found.text
    text, clause = owner[told], ends[found.start[told]]
    new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (clause[1:] != clause[:-1])]))
    length = np.diff(np.append(new, len(told)))
    kind, weight = kind[told], weight[told]
    following = np.minimum(told + 1, len(owner) - 1)
    closing = (following == told) | (owner[following] != text) | (ends[found.start[following]] != clause)
    kind[closing & (kind == THREAT)] = CLOSING_THREAT
    aimed, _ = transduce(BACKWARD, kind, new, length, back=True)
    _, gain = transduce(FORWARD, aimed, new, length)
    return text[new], np.add.reduceat(weight * gain, new)


def text_evidence(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Of each text: its strongest clause, the logarithms of all clauses' sum and number, and of its length."""
    found = words(texts, letters=True)
    text, score = clause_scores(found, lexicon)
    out = np.zeros((len(texts), 4))
    np.maximum.at(out[:, 0], text, score)
    out[:, 1] = np.log1p(np.bincount(text, score, len(texts)))
    out[:, 2] = np.log1p(np.bincount(text[score > 0], minlength=len(texts)))
    out[:, 3] = np.log1p(np.diff(found.first))
    return out


def learn_lexicon(seen: DataFrame) -> Lexicon:
    """Find the markers that toxic documents use; `seen` has text and label."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=4 << 20):
            found = words(part.column("text"), letters=True)
            text = found.text
            values, owners = zip(*((v, text[w]) for v, w in marker_hashes(found, np.arange(len(text)))))
            values, owners = np.concatenate(values), np.concatenate(owners)
            order = np.argsort(owners, kind="stable")
            markers, first = distinct(values[order], np.searchsorted(owners[order], np.arange(len(part) + 1)))
            toxic = np.repeat(part.column("label").to_numpy(), np.diff(first))
            names, place = np.unique(markers, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names.view(np.int64)), pa.array(np.bincount(place, toxic, len(names)).astype(np.int64)),
                 pa.array(np.bincount(place, 1 - toxic, len(names)).astype(np.int64))], ["marker", "toxic", "clean"])

    totals = seen.agg(F.sum("label"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    weight = F.log((F.col("toxic") + 0.1) / (F.col("clean") + 0.5) * F.lit((clean + 1) / (toxic + 1)))
    markers = seen.select("text", F.col("label").cast("int")).mapInArrow(count, "marker long, toxic long, clean long")
    markers = markers.groupBy("marker").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    markers = markers.withColumn("weight", weight).filter((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_WEIGHT))
    best = markers.orderBy(F.desc(F.col("weight") * F.log1p("toxic")), "marker").limit(MOST_MARKERS).select("marker", "weight").collect()
    return Lexicon(np.array([r["marker"] for r in best], np.int64).view(np.uint64), np.array([r["weight"] for r in best], float))


def toxicity_scores(docs: DataFrame, labels: DataFrame, modulo: int = 3, remainder: int = 1, accept: float = 0.7) -> DataFrame:
    """Score the toxicity of every document.

    `labels` has doc_id and toxic (0 or 1). Documents whose crc32(doc_id as text) modulo
    `modulo` is `remainder` are held out: their labels are not learned.

    Returns for each input row doc_id, held_out, score (0 to 1; higher means that toxic 1
    is likelier) and predicted (1 if score >= `accept`, else 0). Null and empty texts are
    scored like texts without a match. Without labels of both kinds every score is the labels' mean, or 0.
    """
    known = training_labels(labels, "toxic", modulo, remainder, MOST_LABELS)
    seen = materialize(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))     # MOST_LABELS rows at most
    lexicon = learn_lexicon(seen)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            values = text_evidence(part.column("text"), lexicon)
            rows = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(rows, pa.array(values.ravel()))],
                                             ["key", "evidence"])

    examples = materialize(seen.select(F.col("label").cast("long").alias("key"), "text").mapInArrow(weigh, "key long, evidence array<double>"))
    mean = examples.agg(F.avg("key")).first()[0] or 0.0
    if 0 < mean < 1:
        table = examples.select(F.col("key").cast("double").alias("label"), array_to_vector("evidence").alias("features"))
        fit = LogisticRegression(regParam=0.001, maxIter=50).fit(table)
        total = F.lit(float(fit.intercept))
        for i, w in enumerate(fit.coefficients):
            total = total + F.lit(float(w)) * F.col("evidence").getItem(i)
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
    else:
        score = F.lit(float(mean))
    found = docs.select(F.col("doc_id").cast("long").alias("key"), "text").mapInArrow(weigh, "key long, evidence array<double>")
    return found.select(F.col("key").alias("doc_id"), score.alias("score")).select(
        "doc_id", held_out("doc_id", modulo, remainder).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
