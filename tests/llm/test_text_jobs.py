"""Each text operator against a brute-force version, on small rows made up here."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    components,
    exact_dedup,
    fingerprints,
    near_dedup,
    packing,
    personal_data,
    piece_codec,
    sharding,
    token_counts,
    toxicity,
    warc,
)
from shelfwise.workspace import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, id long, component_id string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(n))


def odd_texts():
    """Made-up texts: copies, edited copies, blanks, nulls, white space, other scripts, a long one."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(3, 90)) for _ in range(40)]
    edited = []
    for text in base[:20] + [base[0]] * 15:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        edited.append(" ".join(parts))
    odd = [None, None, "", " ", "a", "A", "a  b\n\n c ", "漢字 ゼ🎉 é", "▁x", "aaaaaaaaaaaaaaaa", "<|endoftext|> b", words(rng, 20000)]
    return base + base[:7] * 3 + edited + odd


@pytest.fixture(scope="module")
def docs(spark):
    texts = odd_texts()
    rows = [(i, t, "en", f"s{min(i % 9, 4)}" if i % 11 else None, 0, True, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def components_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 299), (300, 299)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(3))
    linked = [(a, b) for a, b in links if a != b]
    expected = components_of({n for link in linked for n in link}, linked)
    assert {r["id"]: r["component"] for r in found.collect()} == {n: c for n, c in expected.items() if n != c}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80), (2, 50)])
def test_near_duplicates_match_all_pairs(docs, size, percent):
    sets = {}
    for i, text in enumerate(odd_texts()):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components_of(sets, links)
    found = by_id(near_dedup.near_duplicates(docs, words=size, percent=percent))
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_near_duplicates_compare_members_of_lists_in_passes(spark, monkeypatch):
    # Made-up copies of one text, each with its own edits: some are similar to
    # each other only through a third one.
    monkeypatch.setattr(near_dedup, "FANOUT", 1)
    rng = random.Random(2)
    base = words(rng, 60).split(" ")
    rows = []
    for i in range(60):
        text = list(base)
        for place in rng.sample(range(60), rng.randrange(5)):
            text[place] = f"edit{rng.randrange(4)}"
        rows.append((i, " ".join(text)))
    sets = {i: {tuple(t.split(" ")[k : k + 3]) for k in range(58)} for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == components_of(sets, links)


def test_near_duplicates_with_repeated_ids(spark, monkeypatch):
    # Made-up texts.  Of two copies with their own last words one is stored twice;
    # another id has two texts, each with a copy.  All is left to the later passes.
    monkeypatch.setattr(near_dedup, "FIRST_PARTNERS", 0)
    monkeypatch.setattr(near_dedup, "FANOUT", 1)
    rng = random.Random(8)
    rows = []
    for i in range(0, 400, 100):
        text, second = words(rng, 20), words(rng, 40)
        rows += [(i + 50, f"{text} {words(rng, 2)}")] * 2 + [(i + 51, f"{text} {words(rng, 2)}")]
        rows += [(i + 60, rows[-1][1]), (i + 60, second), (i + 61, f"{second} {words(rng, 1)}")]
    sets = [(i, {tuple(t.split(" ")[k : k + 3]) for k in range(len(t.split(" ")) - 2)}) for i, t in rows]
    links = [(a, b) for a, one in sets for b, other in sets if a < b and 100 * len(one & other) >= 80 * len(one | other)]
    expected = components_of(dict(rows), links)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=80)
    assert sorted((r["doc_id"], r["component_id"]) for r in found.collect()) == sorted((i, expected[i]) for i, _ in rows)


def test_exact_duplicates_keep_the_largest_id(docs):
    texts = [text or "" for text in odd_texts()]
    found = by_id(exact_dedup.duplicate_report(docs))
    for i, text in enumerate(texts):
        group = [k for k, other in enumerate(texts) if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        assert tuple(found[i]) == (i, max(group), len(group), i == max(group), digest)
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, r in found.items() if r["kept"])


def test_one_row_stays_of_repeated_ids_and_texts(spark):
    # Made-up rows, some of them delivered again with another source.
    rows = [(1, "a", "x"), (2, "a", "x"), (2, "a", "y"), (2, "b", "x"), (3, "c", "x"), (3, "c", "x"), (4, "d", "x")]
    rows += [(None, "e", "x"), (None, "e", "x"), (None, "a", "x"), (5, None, "x"), (5, "", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = exact_dedup.without_duplicates(table)
    assert kept.columns == table.columns
    found = [(r["doc_id"], r["text"] or "") for r in kept.collect()]
    assert sorted(found, key=str) == sorted([(2, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e"), (5, "")], key=str)


def test_shards_have_equal_rows_and_the_mixture(docs):
    found = by_id(sharding.interleaved_shards(docs, 4))
    sources = {r["doc_id"]: r["source"] or "" for r in docs.collect()}
    shards = [[r for r in found.values() if r["shard"] == k] for k in range(4)]
    assert len(found) == len(sources)
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    for rows in shards:
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        for source in set(sources.values()):
            share = sum(s == source for s in sources.values()) / 4
            assert abs(sum(sources[r["doc_id"]] == source for r in rows) - share) < 2


def test_packing_gives_back_every_id(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), with_ids=True).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(odd_texts()):
        own = sorted(pieces[i], key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in own]).tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert len(own) == -(-len(ids) // 1024)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_open_sequences_take_the_tightest_fit_and_close_the_fullest():
    sequences = packing.OpenSequences(10, 2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (9, 5, 6)] == [(2, 0), (3, 0), (4, 0)]
    assert sequences.place(1) == (4, 6)  # sequence 2 was the fullest and is closed


def test_piece_codec_equals_the_library(docs):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rng = random.Random(3)
    # Made-up strings of characters that tokenizers treat specially.
    texts = odd_texts() + ["".join(rng.choice("ab thé \n▁漢🎉<s>0x0A.") for _ in range(30)) for _ in range(300)]
    codec = piece_codec.PieceCodec(model)
    for text in texts:
        ids = library.encode(text or "")
        assert codec.encode(text or "") == ids
        assert codec.decode([*ids, 2]) == library.decode([*ids, 2])
    encoded = piece_codec.encode_documents(docs, model)
    decoded = by_id(piece_codec.decode_documents(encoded, model))
    digests = by_id(piece_codec.round_trip_digests(docs, model))
    for i, row in by_id(encoded).items():
        assert row["ids"] == [*library.encode(odd_texts()[i] or ""), 2]
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded[i]["text"].encode()).hexdigest()
        assert digests[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, row["ids"])).encode()).hexdigest()


def test_token_counts_are_remembered(spark, docs, monkeypatch):
    import sentencepiece

    model = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    cache = new_run_dir(spark, "test_counts")
    for _ in range(2):
        found = by_id(token_counts.count_tokens(docs, model, cache))
        for i, text in enumerate(odd_texts()):
            assert tuple(found[i]) == (i, len((text or "").encode()), len(library.encode(text or "")))
        stored = spark.read.parquet(cache)
        assert stored.count() == len({text or "" for text in odd_texts()})


def test_fingerprints_are_alike_after_an_edit_only(docs):
    texts = [text or "" for text in odd_texts()]
    found = by_id(fingerprints.fingerprint_stability(docs))
    same = {}
    for i, text in enumerate(texts):
        following, cut = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
        assert same.setdefault(text, found[i]["fingerprint"]) == found[i]["fingerprint"]
    # The first texts are unrelated to the next one; later ones are copies in a row.
    long = [r for i, r in found.items() if i < 39 and len(texts[i]) > 100]
    assert np.mean([r["near_edited"] for r in long]) > np.mean([r["near_next"] for r in long]) + 0.3


def test_fingerprint_blocks_join_at_their_edges(docs, monkeypatch):
    whole = by_id(fingerprints.fingerprint_stability(docs))
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 7)
    assert by_id(fingerprints.fingerprint_stability(docs)) == whole


def test_strict_personal_data_equals_the_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(4)
    # Made-up strings that nearly match; none is anyone's data.
    texts = ["".join(rng.choice("ab@@..++--0123 ()") for _ in range(60)) for _ in range(3000)]
    texts += ["4111 1111 1111 1111", "1.2.3.4.5", "256.1.1.1", "a@b.c@d.e", "+1 (234) 555-0000", "0" * 5000 + ".1.1.1"]
    for text in texts:
        expected = []
        for kind, pattern in patterns.items():
            for match in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", match[0])
                wrong = {
                    "email": lambda found: False,
                    "ip": lambda found: any(len(p.lstrip("0")) > 3 or int(p[-9:]) > 255 for p in found.split(".")),
                    "card": lambda found: not 16 <= len(digits) <= 19 or not personal_data.luhn(digits),
                    "phone": lambda found: not 8 <= len(digits) <= 15,
                }
                if not wrong[kind](match[0]):
                    expected.append((kind, *match.span()))
        assert personal_data.strict_spans(text) == expected


def test_personal_data_is_found_and_masked(spark):
    # Made-up contact data.
    rows = [(i, f"please call (415) 555-{i:04} or write to ann{i} [at] mail [dot] org") for i in range(1000, 1040)]
    rows += [(1, None), (2, ""), (3, "mail a@b.org, host 10.0.0.1")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    found = by_id(personal_data.find_personal_data(table))
    assert found[1]["spans"] == found[2]["spans"] == []
    assert [tuple(s) for s in found[3]["spans"]] == [("email", 5, 12, True), ("ip", 19, 27, True)]
    assert {s["kind"] for s in found[1000]["spans"]} == {"email", "phone"}
    masked = by_id(personal_data.without_personal_data(table))
    assert masked[1]["text"] is None
    assert masked[3]["text"] == "mail <email>, host <ip>"
    assert masked[1005]["text"] == "please call <phone> or write to <email>"


def test_loose_addresses_are_found_in_any_case():
    # A made-up address.
    text = "WRITE TO JANE [AT] EXAMPLE [DOT] ORG"
    for written in (text, text.lower(), text.title()):
        assert [span[:3] for span in personal_data.loose_spans(written, [])] == [("email", 9, 36)]


def test_archives_give_back_every_page(spark):
    rng = random.Random(6)
    html = [None, "", "é\r\n\r\nWARC/1.1\r\n", words(rng, 3000)] + [f"<p>{words(rng, 50)}</p>" for _ in range(30)]
    # Made-up pages; every other payload is there several times.
    rows = [(i, f"http://x/{i % 7}" if i % 5 else None, html[i % 2 * i % len(html)]) for i in range(120)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    folder = new_run_dir(spark, "test_warc")
    manifest = warc.write_archives(pages, folder, roll_bytes=5000).collect()
    assert len(manifest) > 2
    assert sum(r["records"] for r in manifest) == len(rows)
    found = by_id(warc.read_archives(spark, folder), "page_id")
    texts = [h or "" for _, _, h in rows]
    for i, text in enumerate(texts):
        first = texts.index(text)
        row = found[i]
        assert row["payload_bytes"] == len(text.encode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert row["html"] == (text if first == i else None)


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(7)
    # Made-up insults in made-up text; a third of those held out are disguised.
    insults = ["zurkelbonk", "frumpwit", "snorkgob"]
    rows, labels = [], []
    for i in range(600):
        text, toxic = words(rng, 40).split(" "), i % 4 == 0
        if toxic:
            word = rng.choice(insults)
            text[rng.randrange(40)] = "-".join(word) if i >= 400 and i % 3 == 0 else word
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    table = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string").withColumn("score", F.lit(1))
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, known.filter("doc_id < 400"))
    scores = by_id(toxicity.score_toxicity(table, model))
    right = [(scores[i]["score"] >= 0.3) == bool(toxic) for i, toxic in labels[400:]]
    assert np.mean(right) > 0.95
    assert scores[1000]["score"] == scores[1001]["score"] < 0.3
    assert model.worst_words(pa.array(["frumpxwit"]))[0] > model.worst_words(pa.array(["frum wit"]))[0]
    kept = toxicity.without_toxic(table, model)
    assert kept.columns == table.columns and 430 < kept.count() < 470


def test_empty_tables(spark, empty):
    model, ranks = tokenizer("piece_bpe_32k.model"), tokenizer("byte_bpe_50k.tiktoken")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_dedup.near_duplicates(empty),
        exact_dedup.duplicate_report(empty),
        sharding.interleaved_shards(empty),
        packing.pack_documents(empty, ranks),
        piece_codec.round_trip_digests(empty, model),
        token_counts.count_tokens(empty, model),
        fingerprints.fingerprint_stability(empty),
        personal_data.find_personal_data(empty),
        toxicity.score_toxicity(empty, toxicity.fit_toxicity(empty, labels)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
    folder = new_run_dir(spark, "test_warc")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_rows_without_an_id(spark):
    # Made-up rows with repeated and missing ids.
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("s"))
    assert near_dedup.near_duplicates(table).count() == 5
    assert near_dedup.without_near_duplicates(table).count() == 5
    assert exact_dedup.duplicate_report(table).filter("kept").count() == 3
    assert fingerprints.fingerprint_stability(table).count() == 5
    assert sharding.interleaved_shards(table).count() == 5
    assert token_counts.count_tokens(table, tokenizer("piece_bpe_32k.model")).count() == 5


def test_bitmaps_never_differ_in_more_bits_than_shingles():
    rng = np.random.default_rng(5)
    shared = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [shared, np.append(shared[:150], rng.integers(0, 2**63, 40).astype(np.uint64)), shared[:0], shared[:1]]
    bitmaps = near_dedup._bitmaps(np.concatenate(sets), np.array([len(s) for s in sets])).reshape(len(sets), -1)
    for one, bits in zip(sets, bitmaps, strict=True):
        for other, others in zip(sets, bitmaps, strict=True):
            differing = int(np.bitwise_count((bits ^ others).view(np.uint64)).sum())
            assert differing <= len(np.setxor1d(one, other))
