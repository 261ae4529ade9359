"""Token alignment, host rules and the conversation tree against brute-force
versions, and the text jobs on very long texts.  All texts are made up here."""

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from shelfwise.llm import (
    alignment,
    exact_dedup,
    fingerprints,
    host_rules,
    packing,
    personal_data,
    prefix_trie,
    store,
    token_counts,
    toxicity,
    words,
)
from tests.llm.test_text_jobs import SCHEMA, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


FILES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def texts():
    more = ["a <|endoftext|> b", "a ", "  a", "x\n" * 50, "one two three four five six " * 9, "# " * 40, "é" * 30, "a▁b", "</s>"]
    return odd_texts() + more


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i // 2 if i < 10 else i, t, "en", f"s{min(i % 9, 4)}" if i % 11 else None, 0, True, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def aligned(text, a, b):
    """Groups as text and links, by comparing all ends of both token lists."""
    spaced = f" {text}".encode()
    a_ids, b_ids = a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)
    a_ends = [0]
    for i, (_, end) in zip(a_ids, a.encode(f" {text}", add_special_tokens=False).offsets, strict=True):
        a_ends.append(end)
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
    if not text or b"".join(pieces) != spaced:
        return [], [], "", []
    b_ends = np.cumsum([0, *map(len, pieces)]).tolist()
    return a_ids, b_ids, a_ends, b_ends


def test_alignment_equals_brute_force(spark, docs, texts):
    a = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=tokenizer(FILES[1]))
    ranks = packing.ByteLevelEncoder(tokenizer(FILES[0]))
    widths = alignment.Aligner(*map(tokenizer, FILES))._a_lengths
    want, links = [], Counter()
    for row in docs.select("doc_id", "text").collect():
        text = row.text or ""
        a_ids, b_ids, _, b_ends = aligned(text, a, b)
        assert not a_ids or a_ids == ranks.plain_ids(f" {text}").tolist()
        a_ends, groups, own, i, j = np.cumsum([0, *widths[a_ids]]).tolist() if a_ids else [0], [], [], 0, 0
        for end in sorted({*a_ends[1:]} & {*b_ends[1:]} if a_ids else ()):
            to_i, to_j = a_ends.index(end), b_ends.index(end)
            groups.append(f"{','.join(map(str, a_ids[i:to_i]))}|{','.join(map(str, b_ids[j:to_j]))}")
            own.append((a_ids[to_i - 1], b_ids[to_j - 1]))
            i, j = to_i, to_j
        links.update(own)
        want.append((row.doc_id, len(a_ids), len(b_ids), own, ";".join(groups)))
    best = defaultdict(int)
    for (_, piece), n in links.items():
        best[piece] = max(best[piece], n)
    want = [
        (i, n_a, n_b, len(own), len(own), sum(links[x] == best[x[1]] for x in own), sum(links[x] for x in own), sha256(groups.encode()).hexdigest() if groups else "")
        for i, n_a, n_b, own, groups in want
    ]
    got = alignment.alignment_report(docs, *map(tokenizer, FILES)).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert sum(row.n_a > 0 for row in got) > 60


def test_written_groups_and_parts_of_long_texts(spark, docs, monkeypatch):
    whole = {tuple(r) for r in alignment.align_documents(docs, *map(tokenizer, FILES)).select("id", "groups", "groups_sha256").collect()}
    assert all(digest == (sha256(groups.encode()).hexdigest() if groups else "") for _, groups, digest in whole)
    batch = pa.array(["word " * 50 + "\n\n end  ", None, "a b"])
    monkeypatch.setattr(alignment, "SLICE_CHARS", 20)
    parts = [part for found in alignment._slices(batch) for part in found]
    assert " ".join(text for row, text in parts if row == 0) == batch[0].as_py() and len(parts) > 10
    assert {row for row, _ in parts} == {0, 2}


def counted(text):
    text = text or ""
    found, lines, places = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)], defaultdict(list)
    for i in range(len(found) - 4):
        places[tuple(found[i : i + 5])].append(i)
    covered = {j for own in places.values() if len(own) > 1 for i in own for j in range(i, i + 5)}
    failed = len(found) < 10 or 100 * len(covered) > 20 * len(found)
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_text_counts_equal_brute_force(docs, texts):
    got = host_rules.judge_documents(docs).drop("doc_id", "kept", "host_rate").collect()
    assert sorted(map(tuple, got)) == sorted(map(counted, texts))


def test_hosts_with_mostly_failing_documents_go(spark):
    """A host of junk, a clean one, one whose only document fails, and many ordinary ones."""
    good = " ".join(f"word{i}" for i in range(30))
    rows = [("junk", "too short")] * 50 + [("junk", good)] * 10 + [("clean", good)] * 60 + [("single", "short"), (None, good), (None, "short")]
    rows += [(f"host{i}", good if i % 10 else "short") for i in range(200)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    judged = host_rules.judge_documents(docs).join(docs, "doc_id").collect()
    assert len(judged) == len(rows)
    for row in judged:
        assert row.kept == (row.text == good and row.source != "junk")
        assert (row.host_rate is None) == (row.source is None)
    single = next(row.host_rate for row in judged if row.source == "single")
    assert 0.1 < single < 0.6  # one failure of one document says little
    assert next(row.host_rate for row in judged if row.source == "junk") > 0.7


def tree(conversations, members=()):
    through, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv in sorted({*conversations, *members}):
        turns = tuple(conversations.get(conv, ()))
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            through[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(through, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        own = (len(through[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[child] for child in children[node])
    return {
        (convs[0], len(node), through[node[:-1]][0] if node else None, len(convs), len(children[node]), leaves[node], saved[node])
        + (sha256(",".join(map(str, ends[node])).encode()).hexdigest(),)
        for node, convs in through.items()
    }


def test_conversation_tree_equals_brute_force(spark):
    """Chat turns made up for the test: many equal conversations, prefixes of others, nulls and repeated turns."""
    rng = np.random.default_rng(4)
    conversations = {int(c): [("user" if i % 2 else None, "hé" * int(x) or None) for i, x in enumerate(rng.integers(0, 3, rng.integers(1, 6)))] for c in rng.permutation(300)}
    conversations |= {c: [("user", "the same"), ("user", "the same")] for c in range(5000, 9000)}
    rows = [(c, i if i else None, role, text, 0, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0, "x")], "conv_id long, turn int, role string, text string, depth int, conv string")
    plain = {c: [(role or "", text or "") for role, text in own] for c, own in conversations.items()}
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns.repartition(5)).collect()} == tree(plain)
    members = spark.createDataFrame([(7,), (10000,), (10001,), (None,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns, members).collect()} == tree(plain, [10000, 10001])
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_empty_tables(empty):
    assert alignment.alignment_report(empty, *map(tokenizer, FILES)).count() == 0
    assert host_rules.judge_documents(empty).count() == 0


def test_long_runs_are_packed_like_the_library_encodes_them():
    library = tokenizers.Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = packing.ByteLevelEncoder(tokenizer(FILES[0]))
    for text in (" " * 1_100_000 + "a", "\n" * 1_100_000 + "b c", "a " + "\t \n" * 50_000 + "b", "x" + " " * 200_000):
        assert np.frombuffer(encoder.encode(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_long_digit_runs_are_searched_once():
    digits = "7" * 1_000_000
    assert personal_data.strict_spans(f"{digits} 10.0.0.1 {digits}.1.2.3.4") == [("ip", 1_000_001, 1_000_009)]


def test_long_texts_are_hashed_in_parts(monkeypatch):
    rng = np.random.default_rng(1)
    text = " ".join("".join(map(chr, rng.integers(97, 123, n))) for n in rng.integers(1, 9, 3000)) + "\n" + "z" * 5000 + " Ä end"
    column, model = pa.array([text, "short one", None]), toxicity.fit_words(["idiot", "moron"], ["table", "window", "garden"])

    def results():
        hashed = [words.word_hashes(data, offsets) for _, data, offsets in words.text_slices(column)]
        found = [np.concatenate(part) for part in zip(*hashed, strict=True)]
        return [*found, fingerprints.fingerprints(column, np.zeros(0, np.uint64)), model.worst_words(column)]

    whole = results()
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 500)
    monkeypatch.setattr(words, "_powers", {})
    for one, other in zip(whole, results(), strict=True):
        assert np.allclose(one, other, rtol=1e-5) if one.dtype.kind == "f" else np.array_equal(one, other)


def test_texts_without_words_are_alike():
    prints = fingerprints.fingerprints(pa.array(["", " \n", "a b"]), np.zeros(0, np.uint64))
    assert fingerprints.likeness(prints[[0, 0]], prints[[1, 2]]).tolist() == [1.0, 0.0]


def test_each_archive_has_a_reading_task(spark):
    from shelfwise.llm import warc
    from shelfwise.workspace import new_run_dir

    pages = spark.range(400).select(F.col("id").alias("page_id"), F.concat(F.lit("http://h/"), "id").alias("url"), F.sha2(F.col("id").cast("string"), 512).alias("html"))
    folder = new_run_dir(spark, "archives")
    manifest = warc.write_archives(pages, folder, roll_bytes=4000)
    read = warc.read_archives(spark, folder)
    assert manifest.count() > 4 and read.select(F.spark_partition_id()).distinct().count() > 2
    assert read.select("page_id").distinct().count() == 400


def test_fingerprints_equal_brute_force(spark, texts):
    """The same random subsets of one lexicon for all texts, by sets of words."""
    found = [set(re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))) for text in texts]
    within = Counter(word for own in found for word in own)
    band = {word for word, n in within.items() if max(2, len(texts) * 0.05) <= n <= len(texts) * 0.2}
    every = sorted(within)
    hashes = words.word_hashes(*_joined(every))[0]
    subsets = [
        {word for word, drawn in zip(every, words.mix(hashes, i + 1) < share * 2.0**64, strict=True) if drawn}
        for i, share in enumerate(fingerprints.SHARES)
    ]
    lists = spark.createDataFrame([(text,) for text in texts], "text string").repartition(3)
    prints = fingerprints.fingerprints(pa.array(texts), fingerprints.lexicon(lists, least_share=0.05, most_share=0.2))
    for i, subset in enumerate(subsets):
        kept = [frozenset((own & band or own) & subset) for own in found]
        assert [not own for own in kept] == (prints[:, i] == 0).tolist()
        assert len(set(kept)) == len(set(prints[:, i].tolist())) == len(set(zip(kept, prints[:, i].tolist(), strict=True)))


def test_likeness_estimates_the_share_of_common_terms():
    for common in (0, 100, 200, 300, 400):
        sides = [
            [" ".join(f"{'both' if i < common else side}-{pair}-{i}" for i in range(400)) for pair in range(60)]
            for side in ("one", "other")
        ]
        one, other = (fingerprints.fingerprints(pa.array(texts), np.zeros(0, np.uint64)) for texts in sides)
        assert abs(fingerprints.likeness(one, other).mean() - common / (800 - common)) < 0.08


def _joined(every):
    """Words as one text's bytes and offsets."""
    data = np.frombuffer(" ".join(every).encode(), np.uint8)
    return data, np.array([0, len(data)])


def test_common_texts_beyond_the_broadcast_bound(docs, monkeypatch):
    """The same rows when common keys are split off and the others shuffled."""

    def results():
        counts = token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model"))
        return [sorted(map(str, df.collect())) for df in (exact_dedup.duplicate_report(docs), counts)]

    whole = results()
    monkeypatch.setattr(store, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(store, "COMMON_ROWS", 2)
    assert results() == whole


def test_rows_delivered_twice_keep_their_own_columns(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (2, "a", "y"), (3, "b", "z"), (None, None, "n"), (None, "", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _digest string")
    kept = exact_dedup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["_digest"]) for r in kept.collect()) == [(0, "n"), (2, "y"), (3, "z")]
