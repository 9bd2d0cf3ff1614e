"""The training-data operators on small made-up rows, against brute force or laws they must keep."""

import itertools
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartsignal.llm.components import components
from cartsignal.llm.decontamination import benchmark_leaks, decontaminated
from cartsignal.llm.elias_fano import EliasFano, map_arrays
from cartsignal.llm.language import MOST_CHAINS, RUN, chances, training_chains, language_predictions, language_runs
from cartsignal.llm.language_model import language_model_scores, train
from cartsignal.llm.mixing import mix_documents, mix_pieces, mix_slots, mixed
from cartsignal.llm.near_duplicates import near_duplicates, without_near_duplicates
from cartsignal.llm.neighbours import nearest_neighbours
from cartsignal.llm.quality import good_documents, quality_scores
from cartsignal.llm.sharding import place, shard_documents
from cartsignal.llm.token_lengths import PATTERN, encoded_lengths, length_histogram, token_count
from cartsignal.llm import toxicity as tox
from cartsignal.llm.toxicity import toxicity_scores
from cartsignal.llm.words import text_slices, words

DOCS = "doc_id long, text string, lang string, source string, kept string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(draw, size, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(size))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: distinct ones, copies, near copies, repeated rows, nulls and blanks."""
    draw = random.Random(5)
    texts = [sentence(draw, draw.randint(1, 80)) for _ in range(40)]
    base = sentence(draw, 60)
    for k in range(8):
        near = base.split()
        near[k * 7] = "changed"
        texts.append(" ".join(near))
    texts += [base, base.upper(), None, "", " \t\n", "one", "one", "é è", sentence(draw, 20_000), "x" * 5_000]
    out = [(i, t, "ab"[i % 2], [None, "s1", "s2"][i % 3], "k", None) for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, texts[5], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text, width):
    found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_words_match_the_pattern(rows):
    texts = pa.array([r[1] for r in rows])
    for part in text_slices([pa.record_batch([texts], ["text"])], limit=700):
        found = words(part.column("text"))
        spans = [bytes(found.data[a:b]).decode() for a, b in zip(found.start, found.end)]
        assert spans == [w for t in part.column("text").to_pylist() for w in WORD.findall(t or "")]
        names = defaultdict(set)
        for span, value in zip(spans, found.hash):
            names[re.sub("[A-Z]+", lambda m: m[0].lower(), span)].add(int(value))
        assert all(len(v) == 1 for v in names.values()) and len({min(v) for v in names.values()}) == len(names)


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    for width in (4, 5):
        sets = {r[0]: shingle_set(r[1], width) for r in rows if r[0] is not None}
        root = {i: i for i in sets}
        for a in sorted(sets):
            for b in sorted(sets):
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
        got = near_duplicates(docs, width).collect()
        assert len(got) == len(rows)
        for r in got:
            if r.doc_id is not None:
                assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
            else:
                assert r.component_id == 5 and not r.kept
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted({i for i, r in root.items() if i == r})
    assert near_duplicates(empty).count() == 0


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 90), (90, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 61)}, 100: 90}


def test_leaks_match_exact_containment(spark, docs, rows, empty):
    long_text = next(r[1] for r in rows if r[1] and len(r[1]) > 50_000).split()
    items = [(1, " ".join(long_text[500:530])), (2, " ".join(long_text[9_000:9_012]).upper()), (3, "not in any text at all, this one"),
             (4, "one"), (5, None), (6, rows[41][1]), (None, rows[41][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter()
    for doc in rows:
        for item, text in items:
            wanted = shingle_set(text, 5)
            if len(WORD.findall(text or "")) >= 5 and 100 * len(wanted & shingle_set(doc[1], 5)) >= 80 * len(wanted):
                expected[(doc[0], item)] += 1
    assert Counter((r.doc_id, r.item_id) for r in benchmark_leaks(docs, table).collect() if r.item_id) == {
        k: n for k, n in expected.items() if k[1]}
    leaked = {d for d, _ in expected}
    assert {r.doc_id for r in decontaminated(docs, table).collect()} == {r[0] for r in rows} - leaked
    assert benchmark_leaks(docs, table.limit(0)).count() == 0 and benchmark_leaks(empty, table).count() == 0


def test_leaks_of_a_benchmark_with_one_short_item(spark):
    docs = spark.createDataFrame([(1, "and so one two three four five it goes"), (2, "one two three four six")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "One two three four five")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()] == [(1, 7)]


def test_mix_takes_target_words(docs, rows, empty):
    got = mix_documents(docs, block_words=8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    sizes, taken, target = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    order = ["s1", "s2", None]
    levels, left, weights = {}, sum(sizes.values()), dict(zip(order, (5, 2, 1)))
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 3 * sizes[s]]
        levels |= {s: 3 * sizes[s] for s in full} or share
        left -= sum(3 * sizes[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in full} if full else {}
    assert all(abs(target[s] - levels[s]) < 1e-6 * levels[s] and abs(taken[s] - target[s]) <= 16 for s in order)
    assert sorted(map(str, got)) == sorted(map(str, mix_documents(docs, block_words=8).collect()))
    assert mixed(docs).columns == docs.columns and mix_documents(empty).count() == 0


def test_mix_holds_the_texts_of_its_blocks(spark):
    draw = random.Random(2)
    long_text = "  " + sentence(draw, 5_000).replace(" ", " \n", 900) + "\n"
    rows = [(0, long_text, "en", "a", None, None)] + [(i, sentence(draw, 30), "en", "b", None, None) for i in range(1, 500)]
    docs = spark.createDataFrame(rows, DOCS)
    target = {r.source: r.target for r in mix_documents(docs).collect()}
    words_in = Counter()
    for r in mixed(docs).collect():
        assert r.text in rows[r.doc_id][1] and r.lang == "en"
        words_in[r.source] += len(WORD.findall(r.text))
    assert all(abs(words_in[s] - target[s]) <= 128 for s in "ab")
    slots, parts = Counter(), defaultdict(dict)
    for r in mix_pieces(docs, weights=(1, 1)).collect():
        slots[r.shard, r.place] += len(WORD.findall(r.document.text))
        parts[r.document.doc_id][r.number] = r.document.text
    assert sum(n != 64 for n in slots.values()) <= 6
    whole = {i: "".join(t for _, t in sorted(p.items())) for i, p in parts.items()}
    assert whole[0] == long_text


def test_shards_hold_equal_counts(docs, rows, empty):
    got = shard_documents(docs, shards=5).collect()
    assert sorted((r["size"], r.text_crc32) for r in got) == sorted(
        (len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(slots) == 5 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert place(docs, docs.doc_id, docs.text, 3).columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    assert shard_documents(empty).count() == 0


def test_elias_fano_finds_what_it_holds():
    draw = np.random.default_rng(0)
    for top, size in ((2**64 - 1, 3000), (900, 700), (2**40, 1), (50, 0)):
        held = np.unique(draw.integers(0, top, size, dtype=np.uint64))
        code = EliasFano(EliasFano.encode(held))
        assert (code.find(held) == np.arange(len(held))).all()
        asked = draw.integers(0, top, 2000, dtype=np.uint64)
        assert ((code.find(asked) >= 0) == np.isin(asked, held)).all()


def test_language_model_counts(docs, rows, empty):
    tokens = lambda t: [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(t or "")] + [None]
    counts = Counter()
    for r in rows:
        if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 != 2:
            counts.update(tokens(r[1]))
    total = sum(counts.values())
    for r in language_model_scores(docs).collect():
        if r.doc_id is None:
            continue
        own = tokens(rows[r.doc_id][1])
        base = sum(np.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(t in counts for t in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) and r.score <= 0
        assert r.held_out or r.score > r.base_score
    assert language_model_scores(empty).count() == 0


def test_language_model_uses_two_words_of_context(spark):
    # Of "x m p" and "y m q", only the word before m tells what follows it.
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    texts = {i: "x m p" if i % 2 else "y m q" for i in range(400)} | dict(zip(held, ["x m p", "x m q"]))
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in texts.items()], DOCS)
    got = {r.doc_id: r.score for r in language_model_scores(docs).collect()}
    counts = Counter(t for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2)
    n, total = counts["x m p"], counts.total()
    unigram = lambda c: (c + 1) / (4 * total + 6 + 1)
    part = lambda c, of, kinds, lower: max(c - 0.75, 0) / of + 0.75 * kinds / of * lower
    x = part(n, total, 2, unigram(n))
    m = part(n, n, 1, part(n, n, 1, unigram(total)))
    end = part(n, n, 1, part(n, n, 1, unigram(total)))
    p = part(n, n, 1, part(n, total, 2, unigram(n)))
    q = part(0, n, 1, part(total - n, total, 2, unigram(total - n)))
    q_end = part(total - n, total - n, 1, unigram(total))       # "m q" is known, so its successor too
    q_end = part(total - n, total - n, 1, q_end)
    assert abs(got[held[0]] - np.log10(x * m * p * end)) < 0.02
    assert abs(got[held[1]] - np.log10(x * m * q * q_end)) < 0.02


def test_language_model_segments_stay_small(spark):
    # Made-up texts in which every second word is the same.
    draw = np.random.default_rng(1)
    texts = [" ".join(w for n in draw.integers(0, 300, 40) for w in ("the", f"w{n}")) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], DOCS)
    model = train(docs, segment_tokens=500)
    sizes = {s: int(map_arrays(path)["count"].sum()) for s, path in model.files.items()}
    assert sum(sizes.values()) == model.tokens == 200 * 81 and max(sizes.values()) < 1000
    assert model.distinct == len({w for t in texts for w in t.split()}) + 1
    whole, cut = ({r.doc_id: r for r in language_model_scores(docs, segment_tokens=n).collect()} for n in (10**6, 500))
    for i, r in whole.items():
        assert r[:6] == cut[i][:6] and abs(r.score - cut[i].score) < 0.005 * abs(r.score)


def test_length_histogram_matches_truncation(spark):
    lengths = [0, 3, 3, 5, 1024, 1025, 5000, 5000, 70_000]
    got = {r.n_tokens: r for r in length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long")).collect()}
    assert set(got) == set(lengths)
    for n, r in got.items():
        assert (r.documents, r.total_tokens, r.kept_tokens) == (lengths.count(n), sum(lengths), sum(min(n, x) for x in lengths))
        assert (r.longer_documents, r.longer_tokens) == (sum(x > n for x in lengths), sum(x for x in lengths if x > n))


def test_neighbours_find_most_of_the_nearest(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(600, 12))
    vectors[100:140] = vectors[0]           # copies, so that ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (None, [1.0] * 12)]
    got = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    kept, found = vectors.astype(np.float32).astype(float), 0
    assert sorted(got) == list(range(0, 600, 20))
    for q, near in got.items():
        scores = kept @ kept[q]
        assert near == sorted(near, key=lambda x: (-x[1], x[0])) and all(abs(scores[v] - s) < 1e-9 and v != q for v, s in near)
        best = [v for v in np.lexsort((np.arange(600), -np.round(scores, 9))) if v != q][:20]
        found += len(set(best) & {v for v, _ in near})
    assert found >= 0.9 * 20 * len(got)
    assert nearest_neighbours(spark.createDataFrame(odd, "vec_id long, embedding array<float>")).count() == 0


def test_neighbours_of_vectors_of_several_lengths(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.normal(size=6).tolist()) for i in range(50)] + [(60, [1.0] * 7)]
    rows += [(100, [2.0]), (101, [3.0]), (102, [-1.0]), (120, [1.0] * 3), (121, [2.0] * 3)]
    got = defaultdict(list)
    for r in nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), count=5).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert {q: len(v) for q, v in got.items()} == {0: 5, 20: 5, 40: 5, 100: 2, 120: 1}
    assert all(v < 50 for q in (0, 20, 40) for v in got[q]) and got[100] == [101, 102] and got[120] == [121]


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented documents in two made-up languages; a third are shouted junk, a third hold made-up insults."""
    draw, rows, labels = random.Random(9), [], []
    for i in range(360):
        text = sentence(draw, 40, "aeioulmn" if i % 2 else "krtzsgux")
        junk, toxic = i % 3 == 0, i % 3 == 1
        if junk:
            text = "!! ".join(text.upper().split())
        if toxic:
            text = text + " you blarghead. " + sentence(draw, 5) + " blarghish"
        rows.append((i, text, "one" if i % 2 else "two", "s", None, None))
        labels.append((i, int(not junk), int(toxic)))
    rows += [(900, None, None, None, None, None), (901, "", "one", None, None, None), (902, "12 -- !", None, None, None, None)]
    labels += [(5, None, None), (None, 1, 1)]
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_classifiers_on_held_out_documents(labelled, empty):
    docs, labels = labelled
    for score, wanted in ((quality_scores, lambda i: i % 3 != 0), (toxicity_scores, lambda i: i % 3 == 1)):
        got = score(docs, labels).collect()
        assert len(got) == 363 and all(0 <= r.score <= 1 for r in got)
        held = [r for r in got if r.held_out and r.doc_id < 900]
        assert np.mean([r.predicted == wanted(r.doc_id) for r in held]) > 0.95
        assert score(empty, labels).count() == 0
        assert score(docs, labels.limit(0)).count() == 363
    good = good_documents(docs, labels)
    assert good.columns == docs.columns and {r.doc_id for r in good.collect()} >= {i for i in range(360) if i % 3}


def test_clause_machines_follow_the_rules():
    """Random clauses of word classes, against the rules stated for whole clauses."""
    draw = random.Random(8)
    read = [tox.OTHER, tox.INSULT, tox.THREAT, tox.TARGET, tox.NEGATION, tox.REPORT]
    clauses = [draw.choices(read, k=draw.randint(1, 7)) for _ in range(3_000)]
    for clause in clauses:
        if clause[-1] == tox.THREAT:
            clause[-1] = tox.CLOSING_THREAT
    length = np.array([len(c) for c in clauses])
    first, kind = np.cumsum(length) - length, np.concatenate(clauses)
    aimed, _ = tox.transduce(tox.BACKWARD, kind, first, length, back=True)
    _, gain = tox.transduce(tox.FORWARD, aimed, first, length)
    wanted = []
    for clause in clauses:
        for i, kind in enumerate(clause):
            if kind not in (tox.INSULT, tox.THREAT, tox.CLOSING_THREAT):
                wanted.append(1)
                continue
            full = tox.TARGET in (clause[i:] if kind == tox.THREAT else clause)
            wanted.append((1 if full else tox.LOOSE) * (0.5 if tox.NEGATION in clause[:i] else 1) * (0.6 if tox.REPORT in clause[:i] else 1))
    assert np.allclose(gain, wanted)


def test_threats_and_insults_need_a_target():
    """Made-up phrases; `blarghead` stands for a learned insult."""
    lexicon = tox.Lexicon(~words(pa.array(["blarghead"])).hash, np.array([3.0]))

    def score(text):
        return tox.clause_scores(words(pa.array([text]), letters=True), lexicon)[1].max()

    for aimed in ("I will kill you", "you I will kill", "ich werde dich umbringen"):
        assert score(aimed) == tox.THREAT_WEIGHT
    for loose in ("kill", "kill the process", "you kill the process", "kill it, you"):
        assert score(loose) == tox.THREAT_WEIGHT * tox.LOOSE
    assert score("you blarghead") == score("blarghead, that. a blarghead like you") == 3.0 == score("a blarghead") / tox.LOOSE
    assert score("they said kill you") < score("kill you") > score("never kill you")


def test_languages_on_held_out_documents(labelled, empty):
    docs, _ = labelled
    got = {r.doc_id: r for r in language_predictions(docs).collect()}
    assert np.mean([r.lang_pred == ("one" if i % 2 else "two") for i, r in got.items() if i < 900 and r.held_out]) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert language_predictions(empty).count() == 0


def test_word_chances_equal_those_of_all_labelings():
    draw = np.random.default_rng(4)
    emission, moves = draw.normal(size=(6, 5, 3)), draw.normal(size=(3, 3))
    length = np.array([5, 1, 2, 3, 4, 5])
    inside = np.arange(5) < length[:, None]
    chance, moved = chances(np.where(inside[:, :, None], emission, 0), inside, moves)
    total = np.zeros((3, 3))
    for chain, size in enumerate(length):
        paths = list(itertools.product(range(3), repeat=int(size)))
        weight = np.exp([sum(emission[chain, i, k] for i, k in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths])
        weight /= weight.sum()
        wanted = np.zeros((size, 3))
        for path, w in zip(paths, weight):
            wanted[np.arange(size), path] += w
            for a, b in zip(path, path[1:]):
                total[a, b] += w
        assert np.allclose(chance[chain, :size], wanted)
    assert np.allclose(moved, total)


def test_training_gathers_bounded_pieces():
    long_text = " ".join(f"wort{i % 7}é" for i in range(100_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3, 4], "text": [long_text, None, "two words", "x" * 9_000], "label": ["a", "b", "c", "d"]})
    got = pa.Table.from_batches(training_chains([batch])).to_pylist()
    first = [r for r in got if r["doc_id"] == 1]
    assert len(first) == MOST_CHAINS and all(len(r["text"].split()) <= RUN and r["text"] in long_text for r in first)
    assert [(r["doc_id"], r["text"], r["label"]) for r in got[MOST_CHAINS:]] == [(3, "two words", "c")]


def test_language_runs_of_a_text_that_switches(spark, labelled):
    draw = random.Random(6)
    one, two = sentence(draw, 30, "aeioulmn"), sentence(draw, 20, "krtzsgux")      # made-up languages, as in `labelled`
    mixed_text = f"– {one}, {two}! é"
    docs = labelled[0].unionByName(spark.createDataFrame([(1000, mixed_text, None, "s", None, None)], DOCS))
    found = {r.doc_id: r.runs for r in language_runs(docs).collect()}
    runs = found[1000]
    assert sum(r.words for r in runs) == 52 and (runs[0].start, runs[-1].end) == (0, len(mixed_text))
    named = Counter()
    for r in runs:
        named[r.lang] += r.words
        assert 0 <= r.chance <= 1
    assert abs(named["one"] - 30) <= 3 and abs(named["two"] - 20) <= 3
    change = mixed_text.index(two)
    assert any(r.lang == "two" and abs(r.start - change) <= 12 for r in runs)
    assert found[900] == found[901] == found[902] == []
    assert {r.doc_id: r.lang_pred for r in language_predictions(docs).collect()}[1000] == "one"


def test_shards_hold_sources_as_a_multinomial_draw_does(spark):
    shares = {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}
    words_each = 24 * 8192 * 64
    targets = spark.createDataFrame([(k, words_each, words_each * p) for k, p in shares.items()], "source_key string, source_size long, target double")
    counts = mix_slots(targets).groupBy("shard").pivot("source_key", list("abc")).count().collect()
    assert len(counts) == 24
    for key, p in shares.items():
        spread = np.std([r[key] for r in counts]) / np.sqrt(8192 * p * (1 - p))
        assert 0.6 < spread < 1.5


def test_tokens_of_long_white_space(spark, tmp_path):
    """A vocabulary made up for the test: all bytes, and runs of spaces."""
    import base64
    import tiktoken

    ranks = {bytes([b]): b for b in range(256)} | {b" " * 2 ** k: 255 + k for k in range(1, 5)} | {b" a": 300}
    coder = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in (" " * 20_001, "a" + " " * 20_001 + "a b", " " * 12_345 + "\n" * 11_111 + "a", "a  b " + " " * 30_000):
        assert token_count(coder, text) == len(coder.encode_ordinary(text))
    path = tmp_path / "test.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % r for t, r in ranks.items()))
    docs = spark.createDataFrame([(1, "a" + " " * 2_000_000 + "a"), (2, None), (3, "")], "doc_id long, text string")
    assert {tuple(r) for r in encoded_lengths(docs, str(path)).collect()} == {(1, 2 + 124_999 + 4), (2, 0), (3, 0)}


def test_quality_with_clashing_columns(spark, labelled):
    docs, labels = labelled
    more = docs.withColumn("label", F.lit("x")).withColumn("statistics", F.lit(1)).withColumn("quality", F.lit(None).cast("int"))
    assert quality_scores(more, labels).count() == docs.count()
    assert good_documents(more, labels).columns == more.columns
