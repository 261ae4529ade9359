"""The text jobs over whole folders of tables, each against a plain computation."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
import tokenizers

import corpus_pipeline
from shelfwise.llm import personal_data, queries, toxicity

LIBRARY_IDS = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def folder(tables_dir):
    return tables_dir("sf0.001")


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row.doc_id: row.text or "" for row in rows}


def by_id(df):
    rows = {row[0]: row for row in df.collect()}
    assert len(rows) == df.count()
    return rows


def test_personal_data_spans(spark, folder, texts):
    found = by_id(queries.personal_data_spans(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = personal_data.strict_spans(text)
        row, listed = found[doc_id], [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [
            sum(span[0] == kind for span in spans) for kind in personal_data.KINDS
        ]
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
    assert sum(row.n_email for row in found.values()) > 0


def test_token_counts_and_round_trip(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer(PIECES))
    counts = by_id(queries.document_token_counts(spark, folder))
    digests = by_id(queries.piece_round_trip(spark, folder))
    assert counts.keys() == digests.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = model.encode(text)
        assert counts[doc_id][1:] == (len(text.encode()), len(ids), len(ids) > 4096)
        ids.append(model.eos_id())
        assert digests[doc_id].n_tokens == len(ids)
        assert digests[doc_id].ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[doc_id].decoded_sha256 == sha256(model.decode(ids).encode()).hexdigest()


def test_packed_sequences(spark, folder, texts):
    library = tokenizers.Tokenizer.from_file(tokenizer(LIBRARY_IDS))
    rows = queries.packed_sequences(spark, folder).collect()
    ids = {doc_id: library.encode(text, add_special_tokens=False).ids + [2] for doc_id, text in texts.items()}
    covered, filled = dict.fromkeys(texts, 0), {}
    for row in sorted(rows, key=lambda row: (row.doc_id, row.piece)):
        own = ids[row.doc_id][row.start : row.start + row.length]
        assert row.start == covered[row.doc_id] and len(own) == row.length
        assert row.ids_crc32 == zlib.crc32(b"".join(number.to_bytes(4, "little") for number in own))
        covered[row.doc_id] += row.length
        filled.setdefault(row.sequence_id, []).append((row.offset, row.length))
    assert covered == {doc_id: len(own) for doc_id, own in ids.items()}
    assert len(filled) <= 1.02 * sum(covered.values()) / 1024 + 1
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_shards_and_copies(spark, folder, texts):
    shards = by_id(queries.mixture_shards(spark, folder))
    copies = by_id(queries.exact_duplicates(spark, folder))
    assert shards.keys() == copies.keys() == texts.keys()
    sizes = [0] * 8
    for row in shards.values():
        sizes[row.shard] += 1
        assert row.text_crc32 == zlib.crc32(texts[row.doc_id].encode())
    assert max(sizes) - min(sizes) <= 1
    last = {text: doc_id for doc_id, text in sorted(texts.items())}
    for doc_id, text in texts.items():
        assert (copies[doc_id].keep_id, copies[doc_id].kept) == (last[text], last[text] == doc_id)


def test_toxicity_scores(spark, folder, texts):
    scores = by_id(queries.toxicity_scores(spark, folder))
    assert scores.keys() == texts.keys()
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores.values())


def test_the_corpus_drops_all_that_is_marked_toxic(spark, folder, texts, monkeypatch):
    # Made-up words, for a model that gives every text one score.
    model = toxicity.fit_words(["zurkelbonk", "frumpwit"], ["table", "window"])
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda docs, labels: model)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for score, kept in ((0.2, len(texts)), (0.4, 0)):
        monkeypatch.setattr(model, "slope", 0.0)
        monkeypatch.setattr(model, "shift", np.log(score / (1 - score)))
        assert np.allclose(model.probabilities(np.zeros(2)), score)
        assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == kept


def test_fingerprints_and_near_duplicates(spark, folder, texts):
    prints = by_id(queries.document_fingerprints(spark, folder))
    groups = by_id(queries.near_duplicate_groups(spark, folder))
    assert prints.keys() == groups.keys() == texts.keys()
    alike = {}
    for doc_id, row in prints.items():
        assert row.n_chars == len(texts[doc_id])
        assert alike.setdefault(texts[doc_id], row.fingerprint) == row.fingerprint
    assert all(row.kept == (row.component_id == doc_id) for doc_id, row in groups.items())


def test_archived_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()
    html = {row.page_id: (row.html or "").encode() for row in pages}
    records = by_id(queries.archived_pages(spark, folder))
    assert records.keys() == html.keys()
    first = {payload: page_id for page_id, payload in sorted(html.items(), reverse=True)}
    for page_id, row in records.items():
        original = first[html[page_id]]
        assert row.payload_bytes == len(html[page_id])
        assert (row.record_type, row.refers_to) == (("response", None) if original == page_id else ("revisit", original))
