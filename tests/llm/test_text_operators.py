"""Each text operator against a plain version of itself, on small corpora with odd rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellarstar.llm import decontamination
from cellarstar.llm.arrow_text import text_slices
from cellarstar.llm.decontamination import decontaminate, find_contamination
from cellarstar.llm.simhash_dedup import close_fingerprints, drop_near_duplicates, merge_labels, simhash_components, text_fingerprint
from cellarstar.llm.substring_dedup import drop_repeated_passages, remove_repeated_passages
from cellarstar.llm.token_counts import count_section_tokens
from cellarstar.llm.token_files import read_token_files, write_token_files
from cellarstar.llm.url_filter import UrlRule, build_trie, filter_urls, look_up
from cellarstar.llm.word_bpe import PATTERN, bpe_decode, bpe_encode, read_ranks


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = by_id(simhash_components(docs))
    prints = np.array([text_fingerprint(t or "", 4) for t in texts], np.uint64)
    assert [found[i]["fingerprint"] for i in range(len(texts))] == prints.view(np.int64).tolist()
    u, v = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4)
    assert [found[i]["component_id"] for i in range(len(texts))] == merge_labels(np.arange(len(texts)), u, v).tolist()


def test_tiles_lose_no_link():
    rng = np.random.default_rng(0)
    left = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    right = np.concatenate([left[:500] ^ (np.uint64(1) << rng.integers(0, 64, 500, dtype=np.uint64)), left[500:600] ^ np.uint64(15)])
    u, v = close_fingerprints(left, right, 4)
    every = np.unique(np.concatenate([left, right]))
    got = merge_labels(np.arange(len(every)), np.searchsorted(every, u), np.searchsorted(every, v))
    i, j = np.nonzero(np.bitwise_count(every[:, None] ^ every[None, :]) <= 4)
    assert np.array_equal(got, merge_labels(np.arange(len(every)), i, j))


def test_one_near_duplicate_stays(docs, no_docs, odd_ids):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} & {5, 6, 7} == {5}
    assert drop_near_duplicates(no_docs).count() == 0
    assert drop_near_duplicates(odd_ids).filter("doc_id = 7").count() == 1


def test_every_near_duplicate_group_keeps_one(spark):
    """Texts are made up: five unlike ones, whose ids are null or shared, and a copy."""
    a, b, c, d, e = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcde")
    rows = [(None, a), (None, b), (None, b), (1, c), (1, d), (1, d), (2, d), (None, d), (3, c), (None, e), (4, e)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(a, None), (b, None), (c, 1), (d, 1), (e, 4)]


def earlier_windows(texts: list[str | None], size: int) -> list[tuple[list[bytes], np.ndarray]]:
    seen, result = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone[i : i + size] = True
            seen.add(window)
        result.append((words, gone))
    return result


@pytest.mark.parametrize("size", [20, 12])
def test_repeated_passages_match_a_set_of_windows(docs, texts, size):
    found = by_id(remove_repeated_passages(docs, size))
    for i, (words, gone) in enumerate(earlier_windows(texts, size)):
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), gone.sum())
        assert found[i]["text"].encode().split() == [w for w, g in zip(words, gone) if not g]
        if not gone.any():
            assert found[i]["text"] == (texts[i] or "")


def test_documents_of_copies_only_go(docs, no_docs, odd_ids):
    kept = drop_repeated_passages(docs)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 5 in ids and not ids & {6, 7}
    assert drop_repeated_passages(no_docs).count() == 0
    assert drop_repeated_passages(odd_ids).count() == 4


def test_repeated_ids_keep_one_copy_and_their_own_words(spark):
    """Texts are made up.  A repeated row stays whole; a cut in one text of an id leaves its other text alone."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, one), (1, one), (2, two), (2, f"{three} {one}"), (3, four), (3, two), (4, four), (None, one), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = sorted((r["doc_id"] or 0, r["n_words"], r["text"].strip()) for r in remove_repeated_passages(docs).collect())
    assert found == sorted([(0, 30, one)] * 2 + [(1, 30, one)] * 2 + [(2, 30, two), (2, 60, three), (3, 30, four), (3, 30, ""), (4, 30, "")])


@pytest.mark.parametrize("slots", [1, decontamination.FEWEST_SLOTS, decontamination.MOST_SLOTS])
def test_contamination_matches_a_scan(spark, docs, texts, no_docs, monkeypatch, slots):
    # A single slot lets nearly every window pass to the join.
    monkeypatch.setattr(decontamination, "slots_for", lambda n_windows: slots)
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    passage = " ".join(texts[5].split()[100:130])
    items = [(1, passage.upper()), (2, passage), (3, "OTHER"), (4, None), (5, "!!"), (10, "a b a B"), (11, "É SS ß"), (12, "x y z " * 9)]
    found = by_id(find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words.findall((text or "").translate(low))
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    for doc, text in enumerate(texts):
        w, hits, names = words.findall((text or "").translate(low)), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hits |= set(range(i, i + size))
                    names |= windows[tuple(w[i : i + size])]
        assert (found[doc]["n_words"], found[doc]["hits"], found[doc]["items"]) == (len(w), sorted(hits), sorted(names))
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, nothing).filter("size(hits) > 0").count() == 0
    assert find_contamination(no_docs, nothing).count() == 0


def test_bit_map_grows_with_the_windows():
    assert [decontamination.slots_for(n) for n in (0, 1_000_000, 10**9)] == [1 << 15, 250_000, 1 << 19]


def test_decontamination_removes_documents_or_words(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(None, f"-> Before, {item.title()}! After."), (None, "clean text"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(str(r["text"]) for r in decontaminate(docs, items).collect()) == ["None", "clean text"]
    left = [r["text"] for r in decontaminate(docs, items, remove="spans").collect()]
    assert sorted(map(str, left)) == ["-> Before, After.", "None", "clean text"]


def test_items_without_an_id_count(spark):
    text = "one two three four five six seven eight nine ten"
    docs, items = spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(None, text)], "item_id long, text string")
    found = find_contamination(docs, items).first()
    assert (found["hits"], found["items"]) == (list(range(10)), [])
    assert decontaminate(docs, items).count() == 0


def test_longest_url_rule_wins(spark):
    rules = [
        UrlRule("allow", "com", "/"),
        UrlRule("block", "example.com", "/en/"),
        UrlRule("allow", "www.example.com", "/en/"),
        UrlRule("block", "example.com", "/en/pa"),
        UrlRule("block", "", ""),
    ][:4]
    trie = build_trie(rules)

    def plain(host, path):
        fits = [r for r in rules if (host == r.host or host.endswith(f".{r.host}")) and path.startswith(r.path)]
        return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)

    for host in ("com", "example.com", "www.example.com", "a.www.example.com", "badexample.com", "example.org", ""):
        for path in ("", "/", "/en", "/en/", "/en/page", "/en/x/y", "//"):
            assert look_up(trie, host, path) == plain(host, path)
    urls = [None, "no scheme", "http://WWW.Example.com/en/1?x=://y", "x://example.com#/en/", "s://example.com/en/a\nb"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows] == [
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("example.com", "", None, "allow"),
        ("example.com", "/en/a\nb", "example.com/en/", "block"),
    ]


def library_ids(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return library, [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_files_round_trip(spark, docs, texts, no_docs, odd_ids, scratch):
    write_token_files(docs, f"{scratch}/ids", tokenizer("byte_bpe_50k.json"), 2)
    found, start = by_id(read_token_files(spark, f"{scratch}/ids")), 0
    for i, ids in enumerate(library_ids(texts)[1]):
        assert found[i]["start"] == start
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == [*ids, 2]
        start += len(ids) + 1
    for name, rows, n in (("none", no_docs, 0), ("odd", odd_ids, 4)):
        write_token_files(rows, f"{scratch}/{name}", tokenizer("byte_bpe_50k.json"), 2)
        assert read_token_files(spark, f"{scratch}/{name}").count() == n


def test_section_tokens_follow_the_offsets(docs, texts):
    library, ids = library_ids(texts)
    for crossing in ("first", "last"):
        found = by_id(count_section_tokens(docs, tokenizer("byte_bpe_50k.json"), crossing))
        for i, text in enumerate(texts):
            data, at = (text or "").encode(), 0
            lines = data.splitlines(keepends=True) if b"\r" not in data else None
            counts = [0] * (data.count(b"\n") + (data[-1:] not in (b"", b"\n")))
            for number in ids[i]:
                size = len(library.id_to_token(number))
                counts[data[: at if crossing == "first" else at + size - 1].count(b"\n")] += 1
                at += size
            assert lines is None or len(lines) == len(counts)
            assert (found[i]["n_tokens"], found[i]["section_tokens"]) == (len(ids[i]), counts)


def test_bpe_matches_the_library_and_decodes(docs, texts, no_docs, odd_ids):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    found = by_id(bpe_decode(bpe_encode(docs, path), path))
    for i, text in enumerate(texts):
        assert found[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(found[i]["decoded"]) == (text or "").encode()
    assert bpe_encode(no_docs, path).count() == 0
    assert bpe_encode(odd_ids, path).count() == 4


def test_slices_hold_every_row_once(docs):
    batches = docs.select("doc_id", "text").toArrow().to_batches()
    slices = list(text_slices(batches, "text", max_bytes=100))
    assert sum(s.num_rows for s in slices) == docs.count() and max(s.num_rows for s in slices) < 10
