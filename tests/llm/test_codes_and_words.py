"""Token ids, vector codes and spelling variants against plain versions, on small made-up rows."""

import base64
import random
import re
from collections import Counter

import numpy as np
import pytest

from shoplake.llm import bpe, spelling, vector_codes
from shoplake.llm.tokens import PIECES, default_ranks


def test_encoding_equals_the_vocabularys_own_library_and_decodes_exactly(spark):
    tiktoken = pytest.importorskip("tiktoken")
    with open(default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    rng = random.Random(3)
    texts = [None, "", " ", "a" * 30_001, "xyx" * 5000, "it's <|endoftext|>\n \n x", "՘₏12٠ 　 é½", "日本語" * 500,
             "word " * 40_000, *("".join(rng.choices(" \n\tabthe1'!éß\x1c日", k=rng.randint(0, 40))) for _ in range(300))]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(5, texts[5], "again"), (None, "no id", "x")]
    encoded = bpe.encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), default_ranks())
    found = bpe.decode_ids(encoded, default_ranks()).collect()
    expected = [(i, np.array(plain(text or ""), "<u4").tobytes(), (text or "").encode()) for i, text, _ in rows]
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found) == Counter(expected)
    assert bpe.decode_ids(encoded.limit(0), default_ranks()).count() == 0


def test_forgotten_words_are_merged_again(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(bpe, "KNOWN_WORDS", 50_300)
    pairs, texts = bpe.BytePairs(default_ranks()), pa.array(["qzxv jjkw"] + [f"zq{i}qz" for i in range(40)])
    assert pairs.encode(texts[:1]).equals(pairs.encode(texts)[:1])
    assert pairs.decode(pairs.encode(texts)) == [text.encode() for text in texts.to_pylist()]


def test_merges_must_rank_after_their_parts():
    with pytest.raises(ValueError):
        bpe.merge_table({b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"ab": 4})


def test_trees_assign_like_a_full_comparison():
    rng = np.random.default_rng(1)
    for n, m, width, size in [(1, 1, 1, 5), (3, 70, 2, 4), (400, 64, 4, 30), (900, 5, 3, 2), (500, 33, 1, 200)]:
        points, entries = rng.integers(-size, size, (n, width)), rng.integers(-size, size, (m, width))
        nearest = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
        code, sums, counts = vector_codes.assign(points, entries)
        assert code.tolist() == nearest.tolist()
        assert counts.tolist() == np.bincount(nearest, minlength=m).tolist()
        assert sums.tolist() == [points[nearest == e].sum(axis=0).tolist() for e in range(m)]


def test_vector_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(2)
    usable = [(i, i % 3 or None, rng.normal(0, 0.3, 8).tolist()) for i in range(3, 300)]
    usable += [usable[5], usable[5], (7, 1, [0.0] * 8)]  # repeated rows, and an id with two vectors
    odd = [(0, 1, None), (1, 1, [None] + [0.1] * 7), (2, 1, [float("nan")] + [0.1] * 7), (400, 1, [float("inf")] * 8)]
    table = spark.createDataFrame([(*row, "x") for row in odd + usable], "vec_id long, label int, embedding array<double>, code string")
    usable.sort(key=lambda row: (row[0], row[2]))
    points = np.floor(np.array([row[2] for row in usable]) * 256).astype(int).reshape(len(usable), 4, 2)
    entries = points[:16].transpose(1, 0, 2).copy()

    def nearest():
        return np.stack([((points[:, p, None] - entries[p]) ** 2).sum(axis=2).argmin(axis=1) for p in range(4)], axis=1)

    for _ in range(2):
        codes = nearest()
        for p, e in np.ndindex(4, 16):
            if (codes[:, p] == e).any():
                entries[p, e] = points[codes[:, p] == e, p].sum(axis=0) // (codes[:, p] == e).sum()
    codes = nearest()
    errors = ((points - entries[np.arange(4), codes]) ** 2).sum(axis=(1, 2))
    expected = [(row[0], row[1], "".join(f"{c:02x}" for c in code), error) for row, code, error in zip(usable, codes, errors)]
    books = vector_codes.train_codebooks(table, parts=4, size=16)
    assert books.entries.tolist() == entries.tolist()
    assert Counter(map(tuple, vector_codes.encode_vectors(table, books).collect())) == Counter(expected)
    few = vector_codes.train_codebooks(table.where("vec_id < 6"), parts=4, size=16)
    assert few.entries.shape == (4, 3, 2)
    none = vector_codes.train_codebooks(table.limit(0), parts=4)
    assert vector_codes.encode_vectors(table.limit(0), none).count() == 0


def _edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b[k:] for a, b in cuts for c in letters for k in (0, 1)} - {word}


def test_spelling_variants_equal_all_edits(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choices("abeéÉß", k=rng.randint(6, 9))) for _ in range(60)]
    chain = ["kettle-" * 30, "kettla-" * 6, "kottla-"]  # each a variant of the one before
    texts = [None, "", "--- 12", "Abbabe, ABBABE;abbabe_é", " ".join(stems[0] for _ in range(30_000)), *chain]
    for stem in stems:
        copies = [stem] * rng.choice([1, 6, 40])
        texts.append("1".join(copies + [stem[1:], stem[:-1] + "a", stem + "b"] * rng.choice([0, 1, 2])))
    table = spark.createDataFrame([(text, "x", 1) for text in texts + texts[-3:]], "text string, word string, n int")
    counts = Counter()
    for text in texts + texts[-3:]:
        lower = re.sub("[A-Z]+", lambda run: run[0].lower(), text or "")
        counts.update(run for run in re.findall("[A-Za-zÀ-ÿ]+", lower) if len(run) >= 6)
    near = {word: _edits(word, set("".join(counts))) & set(counts) for word in counts}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= 5 * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}
    words = spelling.count_words(table)
    found = spelling.group_variants(words).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert root("kottla") == "kettle"
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_signatures_of_a_small_file_are_not_sent_to_every_task(spark, tmp_path, capsys):
    spark.createDataFrame([("kettle", 9), ("kettla", 1)], "word string, n long").write.parquet(str(tmp_path / "words"))
    near = spelling.near_words(spark.read.parquet(str(tmp_path / "words")))
    near.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert set(map(tuple, near.collect())) == {("kettle", "kettla", 1), ("kettla", "kettle", 9)}
