"""URL filter, chat windows, web archives and embeddings on small made-up rows."""

import numpy as np
import pyarrow as pa
import pytest

from shoplake.llm import chat, embeddings, urls, warc
from shoplake.llm.tokens import default_ranks, tokenizer

RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/x"), urls.Rule("block", "com", "/de/")]


def test_longest_rule_wins_and_the_rest_is_learned(spark):
    rows = [("http://a.org/", "org/", "allow"), ("http://BAD.org/x1?y", "bad.org/x", "block"), ("https://notbad.org/x", "org/", "allow"),
            ("http://w.com/de/1", "com/de/", "block"), ("http://a.org", None, None), ("no address", None, None), (None, None, None),
            ("http://ads.casino.net/win", None, "block"), ("http://news.paper.net/read", None, "allow")]
    table = spark.createDataFrame([(u, "old") for u, _, _ in rows], "url string, verdict string")
    labelled = spark.createDataFrame([(f"{a}.casino.net", "/win", "block") for a in "abcdefgh"]
                                     + [(f"{a}.paper.net", "/read", "allow") for a in "abcdefgh"], "host string, path string, verdict string")
    got = {r.url: (r.rule, r.verdict) for r in urls.filter_urls(table, RULES, labelled).collect()}
    for url, rule, verdict in rows:
        assert got[url][0] == rule and verdict in (None, got[url][1])
    untrained = urls.filter_urls(table, RULES, labelled.limit(0))
    assert untrained.where("rule is null and verdict = 'block'").count() == 0
    assert urls.filter_urls(table.limit(0), RULES, labelled).count() == 0


def test_chat_windows_keep_their_budget(spark):
    # Made-up short turns with long role names and characters that are escaped.
    turns = [(c, i, ["system", "assistant", "a rather long role"][i % 3], "ok <| \\" * (i % 4)) for c in (1, 2) for i in range(400)]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                  default_ranks(), budget=300, history=90).collect()
    sizes = tokenizer(default_ranks()).encode(pa.array([w.text for w in windows]))[1]
    assert 250 < max(sizes) <= 300 and all(size <= w.n_tokens <= 300 for size, w in zip(sizes, windows))


def test_chat_windows_hold_each_target_once(spark):
    # Made-up turns with control strings of this and other templates.
    turns = [(1, 0, "system", "Be <|end|> brief"), (1, 1, "user", "\\<|turn|> hi"), (1, 2, "assistant", "word " * 60),
             (1, 3, "user", None), (1, 4, "assistant", "\\"), (1, 5, "assistant", "yes " * 30), (2, 0, None, "### User: x")]
    windows = chat.format_windows(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                  default_ranks(), budget=110, history=60)
    rows = sorted(windows.collect(), key=lambda r: (r.conv_id, r.window))
    first = [r for r in rows if r.conv_id == 1]
    assert len(first) > 1 and all(r.text.startswith("<|turn|>system") for r in first)
    targets = [chat.unescape(r.text[s.start:s.end]) for r in first for s in r.loss]
    assert targets == ["word " * 60, "\\", "yes " * 30]
    digests = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    assert (digests[1].n_turns, digests[2].n_turns, digests[1].loss_chars) == (6, 1, sum(map(len, targets)))


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>same</p>", "<p>same</p>", None, "", "é\r\n\r\n" * 50, *(f"<p>page {i}</p>" * 20 for i in range(30))]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.b/{i} x", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").coalesce(2)
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert len(got) == len(html) and all(r.problem is None for r in got.values())
    assert (got[0].record_type, got[0].refers_to, got[1].record_type, got[2].refers_to) == ("revisit", 1, "response", 3)
    assert all(bytes(got[i].payload).decode() == (h or "") for i, h in enumerate(html) if got[i].record_type == "response")
    assert all(got[i].payload_digest == warc.sha1_base32((h or "").encode()) for i, h in enumerate(html))


@pytest.mark.parametrize("change, problem", [
    (lambda r: r.replace(b"WARC/1.1", b"HTTP/1.1"), "no WARC record"), (lambda r: r.replace(b"WARC-Date", b"Date"), "no WARC-Date"),
    (lambda r: r[:-5] + r[-4:], "wrong length"), (lambda r: r.replace(b"page", b"pagf"), "wrong block digest")])
def test_damaged_records_are_told(change, problem):
    record = warc.write_record(1, "http://a.b", b"<p>page</p>", None, False)
    assert warc.read_record(record).problem is None
    damaged = change(record)
    assert warc.read_record(damaged).problem == problem


@pytest.mark.parametrize("block", [2048, 7])
def test_embedding_links_equal_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((25, 16))
    vectors = np.concatenate([c + rng.standard_normal((n, 16)) * 0.12 for c, n in zip(centres, [40] + [3] * 24)]).astype(np.float32)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(900 + i, [float(x) for x in vectors[3]]) for i in range(5)]
    odd = [(800, None), (801, [0.0] * 16), (802, [float("nan")] * 16), (803, [None] * 16), (804, [1.0]), (805, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(table, window=16, block=block).collect()}
    ids = [i for i, _ in rows]
    unit = np.array([v for _, v in rows], np.float32).astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    names = np.array(ids)
    for _ in range(len(ids)):
        names = np.where(linked, names[None, :], 10 ** 9).min(axis=1)
    assert {i: got[i] for i in ids} == {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), names)}
    assert all(got[i] == (0, i) for i, _ in odd)


def test_close_vectors_are_found_in_a_dense_cluster(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(64)
    vectors = centre / np.linalg.norm(centre) * 3 + rng.standard_normal((1500, 64)) / 8  # mutual cosine about 0.9
    twins = vectors[:150] + rng.standard_normal((150, 64)) / 12
    vectors = np.concatenate([vectors, twins, rng.standard_normal((1500, 64))]).astype(np.float32)
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table, window=16, block=256).collect()}
    assert 150 < (linked > 0).sum() < 1000 and got == dict(enumerate(linked.tolist()))
