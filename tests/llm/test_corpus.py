"""Round trips, held-out accuracy and exact small cases for the corpus operators. All texts are made up for the tests."""

import hashlib
import itertools
import random
import zlib
from math import ceil

import numpy as np
import pyarrow as pa
import pytest

from txnflow.llm.chat import rotate_perspectives
from txnflow.llm.decontaminate import benchmark_matches, without_matches
from txnflow.llm.mixing import mix_domains, repeat_documents
from txnflow.llm.quality import text_measures
from txnflow.llm.sharding import add_shards, assign_shards, smallest_capacity
from txnflow.llm.tokencounts import count_tokens
from txnflow.llm import decontaminate, toxicity
from txnflow.llm.toxicity import corpus_words, toxicity_scores, without_toxic
from txnflow.llm.warc import archive_pages_job, read_records, write_archives

DOCS = "doc_id long, text string"


def words(rng, n, stem="w"):
    return " ".join(f"{stem}{rng.randrange(500)}" for _ in range(n))


@pytest.mark.parametrize("block", [3, 7, 1000])
def test_token_counts(spark, tmp_path, block):
    sizes = [[0, 5, 0, 12, 1], [30], [], [2, 2]]
    for i, counts in enumerate(sizes):
        tokens = [t for n in counts for t in [*range(1, n + 1), 0]]
        # The second file ends without a separator.
        np.array(tokens[:-1] if i == 1 else tokens, dtype="<u2").tofile(tmp_path / f"{i}.bin")
    got = sorted((r.path[-5], r.ordinal, r.n_tokens) for r in count_tokens(spark, str(tmp_path), 0, block_tokens=block).collect())
    assert got == [(str(i), k, n) for i, counts in enumerate(sizes) for k, n in enumerate(counts)]


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/x y", long), (7, "http://b", long), (3, None, long), (4, "u\r\nX: 1", ""), (5, "u", None),
             (6, "u", "\r\n\r\nshort"), (8, "v", "\r\n\r\nshort"), (7, "http://b", long), (None, "n", long)]
    df = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, payload int").repartition(3)
    got = read_records(write_archives(df, str(tmp_path / "warc"))).collect()
    assert len(got) == len(pages)
    for r in got:
        html = next(h for i, _, h in pages if i == r.page_id) or ""
        assert r.payload_digest == hashlib.sha1(html.encode()).hexdigest()
        revisit = html == long and r.page_id != 7
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        assert revisit or bytes(r.payload).decode() == html
    df.drop("payload").write.parquet(str(tmp_path / "pages.parquet"))
    assert {r.payload_bytes for r in archive_pages_job(spark, str(tmp_path)).where("page_id in (1, 7)").collect()} == {len(long.encode())}


def test_smallest_capacity():
    rng = random.Random(5)
    for _ in range(60):
        sizes = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        cuts = itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        best = min(max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *c, len(sizes)])) for c in cuts)
        assert smallest_capacity(sizes, shards) == best


def test_shards(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randrange(1, 60))) for i in range(1500)] + [(i, "same") for i in range(300)] + [(None, None), (5, "")]
    got = assign_shards(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(got) == len(rows)
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert set(got["text_crc32"]) == {zlib.crc32((t or "").encode()) for _, t in rows}
    # No packing of the same order does better than the largest shard.
    bytes_ = got.groupby("shard")["size"].sum()
    assert len(bytes_) == 8 and bytes_.max() - bytes_.sum() / 8 <= max(got.groupby("text_crc32")["size"].sum())
    assert add_shards(spark.createDataFrame([], DOCS)).count() == 0


def test_shards_beside_a_large_group_are_even(spark):
    rng = random.Random(11)
    rows = [(i, words(rng, 40)) for i in range(2000)]
    size = sum(len(t) + 1 for _, t in rows)
    for hot in ("one", "other"):  # at different places of the order
        text = hot * 30
        copies = [(i, text) for i in range(size // 2 // len(text))]
        got = assign_shards(spark.createDataFrame(rows + copies, DOCS)).toPandas().groupby("shard")["size"].sum().sort_values()
        assert len(got) == 8 and got.iloc[-2] < 1.5 * size / 7


def test_benchmark_passages(spark):
    rng = random.Random(7)
    items = [(i, words(rng, rng.choice([15, 30, 57]))) for i in range(30)] + [(90, None), (91, "too short"), (None, "a b c")]
    docs, planted = [], set()
    for i in range(200):
        text = words(rng, rng.choice([0, 5, 300]))
        if i % 4 == 0:
            item = items[i % 30]
            passage = item[1].upper().split()
            if i % 8 == 0 and len(passage) > 20:
                passage[10] = "changed,"
            text = f"{text} {'; '.join(passage)}! {text}"
            planted.add((i, item[0]))
        docs.append((i, text))
    docs += [(500, None), (None, items[2][1])]
    df = spark.createDataFrame([(*d, 1) for d in docs], DOCS + ", similarity int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_matches(df, benchmark).collect()}
    assert got == planted | {(None, 2)}
    assert without_matches(df, benchmark).count() == len(docs) - len(planted) - 1
    assert benchmark_matches(df, benchmark.limit(0)).count() == 0


def test_edited_copies_of_repeated_items(spark, monkeypatch):
    rng = random.Random(12)
    items = [f"item{i}x " + " ".join(f"{i}v{k}" for k in range(37)) for i in range(4)]
    rows = [(10 * i + k, t) for i, t in enumerate(items) for k in range(3)]
    docs = []
    for i, t in enumerate(items):
        text = t.split()
        text[8] = text[18] = text[28] = "changed"
        docs.append((i, f"{words(rng, 50)} {' '.join(text)} {words(rng, 50)}"))
    docs, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(rows, "item_id long, text string")
    got = sorted(map(tuple, benchmark_matches(docs, benchmark).collect()))
    assert [(r[0], r[1]) for r in got] == [(i, 10 * i + k) for i in range(4) for k in range(3)]
    assert all(r[2] == pytest.approx(0.6) for r in got)  # 27 of 45 shingles
    monkeypatch.setattr("txnflow.llm.decontaminate.PASS_ITEMS", 5)
    assert sorted(map(tuple, benchmark_matches(docs, benchmark).collect())) == got


def test_excerpts_of_items(spark):
    rng = random.Random(13)
    items = [(i, " ".join(f"{i}v{k}" for k in range(40))) for i in range(100)]
    docs = [(i, f"{words(rng, 60)} {' '.join(t.split()[:30])} {words(rng, 60)}") for i, t in items]  # 28 of 48 shingles
    got = benchmark_matches(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(100)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        text = words(rng, 80).split()
        if i % 5 == 0:  # invented insults with changing endings
            for _ in range(4):
                text[rng.randrange(80)] = "grumblo" + rng.choice("abcdefgh")
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, "")], DOCS)
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity_scores(docs, labels).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, _, _ in rows)
    assert sum(p == y for p, y in held) / len(held) > 0.97
    assert got[None].predicted == got[1000].predicted == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert without_toxic(docs, labels).count() == sum(not r.predicted for r in got.values())
    assert {r.score for r in toxicity_scores(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_follows_word_order(spark):
    rng = random.Random(10)
    rows = []
    for i in range(900):
        text = words(rng, 80).split()
        for at in range(5, 80, 20):  # an invented insult that is harmless the other way round
            text[at:at + 2] = ["dunder", "plonk"] if i % 4 == 0 else ["plonk", "dunder"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    got = toxicity_scores(spark.createDataFrame([r[:2] for r in rows], DOCS), labels).where("held_out").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in got) / len(got) > 0.97


@pytest.mark.parametrize("held", [1, 10**6])
def test_every_word_of_all_texts_is_counted(spark, monkeypatch, held):
    monkeypatch.setattr(toxicity, "HELD_WORDS", held)
    rng = random.Random(3)
    texts = ["a b a b c", "c b rare", None, "", "rare", *(words(rng, 400) + " end" for _ in range(150))]
    before = {}
    for text in texts:
        split = (text or "").split()
        for last, word in zip([None, *split], split, strict=False):
            before.setdefault(word, set()).add(last)
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    key = {}
    for word in before:
        for _, _, found in toxicity._blocks(pa.RecordBatch.from_pydict({"text": [word]})):
            key[int(found.hashes.view(np.int64)[0])] = word
    for frequent in ([], [k for k, word in key.items() if word in ("a", "end", "w7", "w8")]):
        got = {key[r.word]: r.n for r in corpus_words(docs, np.array(frequent, np.int64).view(np.uint64)).collect()}
        assert got.keys() == before.keys() and got["rare"] == 2 and got["a"] == 2
        assert all(abs(got[w] - len(before[w])) <= 0.02 * len(before[w]) + 1 for w in before)


def test_toxic_texts_go_and_all_else_stays(spark):
    texts = ["fine words here", "grumblo grumblo", None, "", "fine words here"]
    rows = [(i, "grumblo it" if i % 3 == 0 else "fine it") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(60)], "doc_id long, toxic int")
    docs = spark.createDataFrame([(i, "x", t, 1.5, "r") for i, t in rows] + [(None, "y", t, None, "s") for t in texts],
                                 "doc_id long, word string, text string, per_word_all double, row string")
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert sorted((r.text or "", r.word) for r in kept.where("doc_id is null").collect()) == [("", "y"), ("", "y"), ("fine words here", "y"), ("fine words here", "y")]
    assert without_toxic(docs.limit(0), labels).count() == 0


def test_long_texts_have_no_false_repeats(spark):
    # The hashes of these two windows differ only in their last 17 bits.
    text = " ".join(["a10703729 b c", "a17816154 b c", *(f"w{i}" for i in range(70_000))])
    got = text_measures(spark.createDataFrame([(1, text), (2, "x y z x y z")], DOCS)).collect()
    assert {r.doc_id: r.n_repeat_words for r in got} == {1: 0, 2: 6}


def test_mixing_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 50, "a" if i % 4 else "b"), "x" if i % 4 else "y") for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None, None)], DOCS + ", domain string")
    targets = {"x": 0.5, "y": 0.5}
    got = mix_domains(docs, docs, targets).toPandas()
    expected = np.array([np.array(p) * n * r for p, n, r in zip(got["posterior"], got["n_tokens"], got["rate"], strict=True)]).sum(0)
    assert expected[0] / expected.sum() == pytest.approx(0.5, abs=1e-3)
    assert (got["rate"] >= 0).all()
    repeated = repeat_documents(docs, docs, targets).groupBy("domain").count().collect()
    assert dict(map(tuple, repeated))["y"] == pytest.approx(600, rel=0.1)


def test_every_speaker_in_turn(spark):
    rows = [("c", 0, "system", "Be kind."), ("c", 1, "ann", "Hi <|im_end|>"), ("c", 2, "bob", None), ("c", 3, "ann", "Bye"),
            ("c", 500, "bob", "Late"), (None, None, None, "lost"), ("s", 0, "system", "alone")]
    got = {(r.conv_id, r.speaker, r.part): r for r in
           rotate_perspectives(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")).collect()}
    assert set(got) == {("c", "ann", 0), ("c", "bob", 0), (None, "unknown", 0)}
    ann = got["c", "ann", 0]
    assert [ann.text[s.start:s.start + s.length] for s in ann.learn] == ["Hi < |im_end|><|im_end|>", "Bye<|im_end|>"]
    assert "<|im_start|>user name=bob\n<|im_end|>\n" in ann.text and ann.text.startswith("<|im_start|>system\nBe kind.")
    assert ann.text.endswith("Bye<|im_end|>\n<|im_start|>user name=bob\nLate<|im_end|>\n")
    empty = spark.createDataFrame([], "conv_id string, turn long, role string, text string")
    assert rotate_perspectives(empty).count() == 0


def test_long_conversations_keep_order_and_context(spark):
    # Invented turns: a conversation of 300, one with repeated and missing turn numbers, and one that ends with a part.
    rows = [("long", i, "system" if i == 0 else ("ann", "bob")[i % 2], f"t{i:04}") for i in range(300)]
    rows += [("same", i // 500 if i >= 20 else None, "ann", f"t{i:04}") for i in range(1100)]
    rows += [("even", i, "bob", f"t{i:04}") for i in range(128)]
    rows = [(*r, 1) for r in rows]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, part int").repartition(5)
    parts = {}
    for r in rotate_perspectives(df).collect():
        parts.setdefault((r.conv_id, r.speaker), {})[r.part] = r
    learnt = {key: [r.text[s.start:s.start + s.length - 10] for _, r in sorted(found.items()) for s in r.learn]
              for key, found in parts.items()}
    assert learnt["long", "ann"] == [f"t{i:04}" for i in range(2, 300, 2)]
    assert learnt["long", "bob"] == [f"t{i:04}" for i in range(1, 300, 2)]
    assert sorted(learnt["same", "ann"][:20]) == [f"t{i:04}" for i in range(20)]
    assert learnt["same", "ann"][20:] == [f"t{i:04}" for i in range(20, 1100)]
    assert [r.n_turns for _, r in sorted(parts["long", "ann"].items())] == [128, 128, 44]
    assert parts["even", "bob"].keys() == {0}
    for part in (1, 2):
        text = parts["long", "ann"][part].text
        assert text.startswith("<|im_start|>system\nt0000<|im_end|>\n") and text.count("t0000") == 1
        assert f"t{part * 128 - 8:04}" in text and f"t{part * 128 - 9:04}" not in text


def test_items_without_id_are_found(spark):
    rng = random.Random(15)
    text = words(rng, 30)
    docs = spark.createDataFrame([(1, text), (2, words(rng, 30)), (3, None)], DOCS)
    items = spark.createDataFrame([(None, text)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in benchmark_matches(docs, items).collect()] == [(1, None)]
    assert sorted(r.doc_id for r in without_matches(docs, items).collect()) == [2, 3]


def test_fingerprints_find_what_an_exact_search_finds(monkeypatch):
    rng = random.Random(16)
    items = [(i, words(rng, rng.randrange(12, 70), f"s{i % 40}v")) for i in range(300)]
    texts = []
    for _, item in items:
        for edit in ("whole", "changed", "excerpt"):
            own = item.split()
            if edit == "changed":
                for at in rng.sample(range(len(own)), len(own) // 12):
                    own[at] = "other"
            elif edit == "excerpt":
                own = own[:ceil(0.75 * len(own))]
            texts.append(f"{words(rng, 40)} {' '.join(own)} {words(rng, 300)}")
    batch = pa.RecordBatch.from_pydict({"text": [t for _, t in items]})
    every = np.concatenate([b["shingle"].to_numpy() for b in decontaminate._item_shingles([batch])]).view(np.uint64)
    index = decontaminate.index_items(items, *np.unique(every, return_counts=True))
    docs = pa.RecordBatch.from_pydict({"text": texts})
    found = {(row, item) for row, hits in decontaminate._matches(docs, index) for item in hits}
    monkeypatch.setattr(decontaminate, "_candidates", lambda index, *_: range(len(index.ids)))
    exact = {(row, item) for row, hits in decontaminate._matches(docs, index) for item in hits}
    assert len(exact) > 800 and found <= exact
    for edit in range(3):
        own = {hit for hit in exact if hit[0] % 3 == edit}
        assert len(own & found) >= 0.97 * len(own)
