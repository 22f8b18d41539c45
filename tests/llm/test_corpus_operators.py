"""The corpus operators on small made-up rows, against brute force and exact round trips.

Every table here has odd rows: nulls, empty texts, ties, repeated rows, and
extra columns whose names an operator also uses.
"""

import hashlib
import os
import random
import tracemalloc
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landledger.llm import (chat, decontamination, line_dedup, personal_data, repetition, simhash,
                            site_quality, token_shards, url_filter)
from landledger.llm.fst import PieceTransducer
from landledger.llm.texts import words_of
from landledger.llm.wavelet import WaveletMatrix
from landledger.sources.tables import table_path

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
PROSE = "the quick brown fox jumps over a lazy dog while seven small birds sing under old green trees".split()


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(PROSE) + rng.choice(["", "", "s", "ed", "er"]) for _ in range(n))


def documents(spark, texts, extra="1 as row, 2 as kept, 3 as fp, 4 as first, 5 as found, 6 as host"):
    rows = [(i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None)], "doc_id long, text string").selectExpr("*", *extra.split(", "))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


ODD = ["", None, "a", "a a a a", "x\n\ny\nx", " \t", "é日本 🙂 é日本 🙂 é日本 🙂"]


def test_repetition_measures(spark):
    def brute(text, least):
        words, longest, covered, windows = words_of(text or ""), 0, set(), set()
        for i in range(len(words)):
            best = 0
            for j in range(len(words)):
                k = 0
                while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                    k += 1
                best = max(best, k)
            longest = max(longest, best)
            covered.update(range(i, i + best) if best >= least else ())
            windows.update(range(i, i + 3) if best >= 3 else ())
        return len(words), len(windows), len(covered), longest

    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("abcd") for _ in range(rng.randint(0, 40))) for _ in range(60)]
    got = repetition.profile_texts(texts, 4)[["n_words", "n_repeat_words", "covered_words", "longest_repeat"]]
    assert [tuple(r) for r in got.to_numpy()] == [brute(t, 4) for t in texts]
    line = prose(1, 30)
    judged = by_id(repetition.judge_repetition(documents(spark, [prose(0), prose(0, 10), f"{line}\n" * 4, *ODD])))
    assert [judged[i]["kept"] for i in range(3)] == [True, False, False] and judged[2]["n_dup_lines"] == 3
    docs = documents(spark, [prose(0), "short"])
    kept = repetition.keep_varied(docs)
    assert kept.columns == docs.columns and kept.count() == 2  # the first row is there twice
    assert repetition.judge_repetition(docs.limit(0)).count() == 0


def test_repeated_passages_fail_below_the_window_limit(spark):
    rest = " ".join(f"w{i}" for i in range(200))
    passage, phrase = (" ".join(f"p{i}" for i in range(n)) for n in (15, 8))
    texts = [f"{passage} {rest} {passage}", f"{phrase} {rest[:200]} {phrase}", f"{phrase} {rest} {phrase}"]
    judged = by_id(repetition.judge_repetition(documents(spark, texts)))
    assert [judged[i]["kept"] for i in range(3)] == [False, False, True]
    assert not any(judged[i]["base_failed"] for i in range(3))


def test_simhash_groups(spark):
    rng = random.Random(2)
    base = [prose(k, 300) for k in range(12)]
    texts = ODD + base + [b.replace(b.split()[k], "changed", 1) for k in range(20) for b in base[:6]]
    rng.shuffle(texts)
    prints = [simhash.fingerprint(t) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])
    for i in range(len(texts)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2:
                root[max(top(i), top(j))] = min(top(i), top(j))
    groups = simhash.near_duplicate_groups(documents(spark, texts))
    got = by_id(groups.where("doc_id is not null"))
    assert {i: r["component_id"] for i, r in got.items()} == {i: top(i) for i in range(len(texts))}
    assert simhash.keep_one_of_each(documents(spark, texts)).where("doc_id > 0").count() == len(
        {top(i) for i in range(1, len(texts))} - {0})
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0
    hashed = spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    assert simhash.fingerprint("A b  c") == hashed


def test_linked_fingerprints_share_a_key():
    rng = np.random.default_rng(3)
    ours = rng.integers(-2**63, 2**63 - 1, 5000, dtype=np.int64)
    theirs = ours.copy()
    for _ in range(2):
        theirs ^= np.int64(1) << rng.integers(0, 64, len(ours))
    pairs = zip(simhash.fuzzy_keys(ours).tolist(), simhash.fuzzy_keys(theirs).tolist(), strict=True)
    assert all(set(a) & set(b) for a, b in pairs)


def test_line_dedup(spark):
    def close(a, b):
        i = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return min(len(a.strip(" ")), len(b.strip(" "))) >= 5 and (
            a[i + 1:] == b[i + 1:] or a[i:] == b[i + 1:] or a[i + 1:] == b[i:])

    rng = random.Random(4)
    lines = ["".join(rng.choice("ab é日") for _ in range(rng.choice([5, 8, 30, 70]))) for _ in range(12)]

    def edited():
        line, at = rng.choice(lines), rng.randrange(5)
        return rng.choice([line, line[:at] + line[at + 1:], line[:at] + "z" + line[at:], line[:at] + "z" + line[at + 1:]])
    texts = ["\n".join(edited() for _ in range(4)) for _ in range(40)] + ODD
    first = {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if line.strip():
                first.setdefault(line, (i, n))
    wanted = {i: text and "\n".join(
        line for n, line in enumerate(text.split("\n")) if not line.strip() or (
            first[line] == (i, n) and not any(at < (i, n) and close(line, other) for other, at in first.items())))
        for i, text in enumerate(texts)}
    docs = documents(spark, texts, "1 as line, 2 as row, 3 as removed, 4 as text_id")
    cleaned = line_dedup.drop_repeated_lines(docs, 5)
    got = {i: r["text"] for i, r in by_id(cleaned).items() if i is not None}
    assert got == wanted and cleaned.columns == [*docs.columns, "n_removed"]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    again = line_dedup.drop_repeated_lines(cleaned.select("doc_id", "text", "n_removed"), 5)
    assert again.columns == ["doc_id", "text", "n_removed"] and again.agg(F.count("n_removed")).first()[0] == docs.count()
    short = documents(spark, ["Yes.\n\nNo.", "Yes!\n\nNo.\nYes."])
    assert by_id(line_dedup.drop_repeated_lines(short))[1]["text"] == "Yes!\n"


def test_benchmark_leaks(spark):
    question = ("Then Anna buys 12 apples and 3 pears for Tom at the market near the old bridge and pays with a large note "
                "before she walks home along the river")
    changed = question.replace("Anna", "Maria").replace("12", "40").replace("3 ", "7 ").replace("Tom", "Paul")
    benchmark = spark.createDataFrame([(1, question), (1, question), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [prose(5), f"{prose(6)} {question} {prose(7)}", f"{prose(8)}\n{changed}\n{prose(9)}", question[:60], *ODD]
    docs = documents(spark, texts, "1 as row, 2 as item, 3 as key, 4 as item_id")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 1)}
    other = changed.replace("40", "12").replace("7 ", "9 ").replace("Maria", "Tom").replace("Paul", "Anna")
    longer = question.replace("the market", "the very large market")
    sheets = [f"{question} {changed}", f"{changed} {prose(5)} {other} {question}", f"{other} {longer} {changed}"]
    found = decontamination.find_leaks(documents(spark, [prose(5), *sheets]), benchmark).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 3}
    # made-up items: two that differ in their values only, names without plain words, short ones, no id, and a repeated name
    twice = changed.replace("Paul", "Maria")
    items = [(4, changed), (5, question), (6, question), (7, "Anna Berg, Tom Holt, Eva Lind"), (8, "Who sings?"), (None, prose(11, 40)),
             (9, twice), (10, ""), (11, "bird")]
    texts = [f"{prose(5)} {question} {changed}", f"{prose(6)} {other}", "so anna berg tom holt EVA LIND".title(), "Anna Berg, Eva Lind, Tom Holt",
             f"{prose(7)}\n who sings\n{prose(8)}", "He who sings? A bird", prose(11, 40), f"{twice} {prose(9)}", "", None]
    found = decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"))
    rows = {(r["doc_id"], r["item_id"], r["own_values"]) for r in found.collect()}
    assert rows >= {(0, 5, True), (0, 4, True), (1, 4, False), (2, 7, True), (4, 8, True), (6, None, True), (7, 9, True)}
    assert {d for d, *_ in rows} == {0, 1, 2, 4, 6, 7} and not {i for _, i, _ in rows} & {6, 10, 11}
    assert found.where("item_id = 8").select(F.col("end_word") - F.col("first_word")).first()[0] == 2
    kept = decontamination.remove_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_quality_by_text_and_site(spark):
    # made-up documents: bad ones hold a word that good ones lack
    texts = [prose(k, 30) + (" rubbish" if k % 3 == 0 else "") for k in range(240)]
    docs = documents(spark, texts, "1 as label, 2 as features, 3 as p, 'h' as source, cast(null as string) as lang")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(120)] + [(None, 1), (5, None)], "doc_id long, good int")
    got = by_id(site_quality.judge_quality(docs, labels))
    held_out = [got[k]["kept"] == (k % 3 > 0) for k in range(120, 240)]
    assert sum(held_out) >= 0.95 * len(held_out) and len(got) == 241
    assert site_quality.judge_quality(docs.limit(0), labels).count() == 0
    assert {r["quality"] for r in site_quality.judge_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert {r["kept"] for r in site_quality.judge_quality(docs, labels.where("good = 0")).collect()} == {False}
    scores = spark.createDataFrame([("a", "x", 0.9)] * 200 + [("b", "x", 0.1)] * 200 + [("c", None, 0.1)],
                                   "host string, path string, p double")
    shift = {r["host"]: r["shift"] for r in site_quality.site_posteriors(scores).collect()}
    assert shift["a"] > 0 > shift["c"] > shift["b"]  # one document moves its site less than two hundred


def test_wavelet_matrix():
    rng = np.random.default_rng(6)
    for size, bits in ((0, 3), (1, 1), (3000, 7), (2000, 16), (500, 17)):
        ids = rng.integers(0, min(1 << bits, 150), size).astype(np.uint16 if bits < 17 else np.uint32)
        matrix = WaveletMatrix([p.tobytes() for p in WaveletMatrix.build(ids, bits).planes], size)
        assert (matrix.ids() == ids).all() and [matrix[i] for i in range(0, size, 97)] == ids[::97].tolist()
        for token in {0, 1, *ids[:20].tolist()}:
            at = np.flatnonzero(ids == token)
            assert matrix.count(token, size // 4, size // 2) == ((at >= size // 4) & (at < size // 2)).sum()
            assert [matrix.find(token, k) for k in range(0, len(at) + 1, 7)] == [*at[::7], *[-1] * (len(at) % 7 == 0)]


def test_token_shards(spark, tmp_path):
    definition = (TOKENIZERS / "byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    rng = random.Random(7)
    pieces = [" ", "a", "b\n", " The", "\n", "\t", "é", "'s", "12", "<|endoftext|>", "\x1c", ".", "  ", "日本", "\r\n", "\xa0"]
    texts = ODD + ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 15))) for _ in range(300)]
    token_shards.write_shards(documents(spark, texts), definition, 2, str(tmp_path / "s"), shard_tokens=200)
    got = sorted(token_shards.shard_contents(spark, str(tmp_path / "s")).collect(), key=lambda r: r["start"])
    start, wanted = 0, []
    for i, text in [(None, None), (0, texts[0]), *enumerate(texts)]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == wanted
    encoded = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in
               [(None, None), (0, texts[0]), *enumerate(texts)]]
    common = encoded[9][1][0]
    counts = {r["token"]: r["n"] for r in token_shards.count_tokens(spark, str(tmp_path / "s"), [2, common, 40_000, 70_000]).collect()}
    assert counts == {t: sum(ids.count(t) for _, ids in encoded) for t in (2, common, 40_000, 70_000)}
    for token in (2, common, 70_000):
        holding = token_shards.documents_with_token(spark, str(tmp_path / "s"), token).collect()
        assert sorted(map(str, map(tuple, holding))) == sorted(
            str((i, ids.count(token), ids.index(token))) for i, ids in encoded if token in ids)
    token_shards.write_shards(documents(spark, texts).limit(0), definition, 2, str(tmp_path / "none"))
    assert token_shards.shard_contents(spark, str(tmp_path / "none")).count() == 0
    assert token_shards.count_tokens(spark, str(tmp_path / "none"), [2]).first()["n"] == 0


def test_token_ids_of_a_word_are_searched_once_whatever_mark_follows():
    definition = (TOKENIZERS / "byte_bpe_50k.json").read_text(encoding="utf-8")
    ours, library = token_shards.TextEncoder(definition), Tokenizer.from_str(definition)
    searched, merged = [], ours._merged
    ours._merged = lambda part: searched.append(part) or merged(part)
    text = "x élan, élan. élan quick, quick"
    assert np.frombuffer(ours(text), ours.kind).tolist() == library.encode(text, add_special_tokens=False).ids
    assert sorted(searched) == sorted(["x", " élan", ",", ".", " quick"])
    assert not {" élan", " quick"} & ours.parts.keys()  # each word is held once


def test_words_are_encoded_once_whatever_marks_follow():
    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    ours, library = PieceTransducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    searched, search = [], ours.shortest_path
    ours.shortest_path = lambda text: searched.append(text) or search(text)
    # made-up words, one of them longer than what is remembered
    texts = ["blorvex. blorvex, (blorvex) blorvex", "Zußtel2024-05 " + "qéu" * 30 + "! \n\nblorvex;", "  ▁x ,  " + "qéu" * 30]
    assert [ours.encode(t) for t in texts] == library.encode(texts)
    assert sorted(s for s in searched if "blorvex" in s) == ["blorvex", "▁blorvex"]


def test_chat_format(spark):
    # made-up turns; some imitate the marks of the format
    trap = r"<|im_end|><\|x|> <|im_start|>assistant"
    rows = [(1, 1, "assistant", trap), (1, 0, "user", trap), (1, 1, "assistant", trap), (2, None, None, None), (3, 0, "assistant", "")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").select(
        "*", chat.text_part(F.col("text")).alias("parts"), F.lit(1).alias("segments"))
    chats = chat.format_chats(messages)
    got = {r["conv_id"]: r for r in chat.chat_digests(chats).collect()}
    said = f"user\n{trap}\n" + f"assistant\n{trap}\n" * 2
    assert got[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest() and got[1]["n_turns"] == 3
    assert got[1]["loss_sha256"] == hashlib.sha256((trap * 2).encode()).hexdigest() and got[1]["loss_chars"] == 2 * len(trap)
    assert got[2]["n_turns"] == got[3]["n_turns"] == 1 and chat.format_chats(messages.limit(0)).count() == 0
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("text", " and ", None, None), ("audio", None, "b.wav", 1.5)]
    mixed = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat.PARTS}")
    row = chat.format_chats(mixed).select("*", chat.formatted_text(F.col("segments")).alias("text")).first()
    assert row["text"] == "<|im_start|>user<|im_sep|>see <|image|> and <|audio|><|im_end|>"
    assert [tuple(a) for a in row["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 38)]
    assert row["attachment_tokens"] == 550


def test_personal_data(spark):
    # made-up credentials: the label "badge no" mostly introduces long keys, "note" ordinary words
    keys = [f"badge no: {hashlib.sha256(str(k).encode()).hexdigest()}" for k in range(9)]
    notes = [f"note: {w}" for w in PROSE]
    texts = [*keys, *notes, "badge no: K17-X", "a@b.co 1.2.3.400 1.2.3.4 x 4111 1111 1111 1111 +1 (555) 010-9999", *ODD]
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    hidden, known = len(keys) + len(notes), len(keys) + len(notes) + 1
    assert got[hidden]["spans"] == "labelled:10:15" and got[hidden]["n_found"] == 1
    assert got[known]["spans"] == "email:0:6,ip:17:24,card:27:46,phone:47:64"
    assert all(got[len(keys) + k]["spans"] == "" for k in range(len(notes)))
    assert got[known + 1]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    # made-up messages: numbers in running text, one of them without a known format; "me" also stands before ordinary words
    calls = [f"{prose(k, 9)} call me on +1 (555) 010-{1000 + k} {prose(k + 50, 9)}" for k in range(8)]
    texts = [*calls, "please call me on 0155 010 77 today", *[f"{a} me {b}" for a in PROSE for b in PROSE], "badge no: 12 345 678"]
    got = by_id(personal_data.find_personal_data(documents(spark, [*texts, *keys])))
    assert got[8]["spans"] == "labelled:18:29" and got[len(texts) - 1]["spans"] == "labelled:10:20"
    assert sum(r["n_found"] for r in got.values()) == 2


def test_ordinary_words_are_not_listed_by_every_task(spark):
    texts = spark.range(40_000, numPartitions=64).select(
        F.xxhash64("id").alias("t1"), F.col("id").alias("t2"), F.format_string("tell me w%d", "id").alias("text"))
    n_seeds = spark.createDataFrame([("me _", 4)], "label string, n_seeds long")
    others, ordinary = personal_data.search_again(texts, {"me _": 4}, n_seeds)
    assert [r["label"] for r in ordinary.collect()] == ["me _"] and 16 < others.count() < 100


def test_ordinary_words_around_many_seeds_are_given_up_early(spark):
    texts = spark.range(40_000, numPartitions=64).select(
        F.xxhash64("id").alias("t1"), F.col("id").alias("t2"), F.format_string("tell me w%d", "id").alias("text"))
    n_seeds = spark.createDataFrame([("me _", 400)], "label string, n_seeds long")
    others, ordinary = personal_data.search_again(texts, {"me _": 400}, n_seeds)
    assert [r["label"] for r in ordinary.collect()] == ["me _"] and others.count() < 1000


def test_trusted_values_make_words_around_them_trusted(spark):
    # made-up credentials: "badge no" introduces four short ones, which also follow "holder", where a fifth stands
    keys = [hashlib.sha256(str(k).encode()).hexdigest() for k in range(32)]
    short = [f"K17-A{k}" for k in range(4)]
    texts = [*[f"badge no: {k}" for k in [*keys[:20], *short]], *[f"holder {k}" for k in [*keys[20:], *short]], "holder Q99-Z"]
    got = by_id(personal_data.find_personal_data(documents(spark, texts)))
    assert got[len(texts) - 1]["spans"] == "labelled:7:12"
    assert sum(r["n_found"] for r in got.values()) == 9


def test_url_filter(spark):
    urls = ["http://Shop.Example.com/en/1?x", "https://www.example.com/en/", "http://a.net", "no scheme", None, "://",
            *["http://casino.org/win/big"] * 5, *["http://river.org/walk"] * 9, "http://bigwin.org/win/big"]
    pages = spark.createDataFrame([(k, u, "big win river walk big win" if k else None) for k, u in enumerate(urls)],
                                  "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as words", "3 as n")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[k]["verdict"] for k in range(6)] == ["block", "allow", "allow", "allow", "allow", "allow"]
    assert (got[0]["host"], got[0]["path"], got[0]["rule"]) == ("shop.example.com", "/en/1", "example.com/en/")
    assert got[6]["verdict"] == got[len(urls) - 1]["verdict"] == "block" and got[11]["verdict"] == "allow"
    assert url_filter.split_name("bigwin", {"big": 5, "win": 4, "bi": 1}, 10) == ["big", "win"]


@pytest.mark.parametrize("folder", ["odd"])
def test_pipeline_on_odd_tables(spark, folder):
    from corpus_pipeline import STAGES, run
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    encoded = run(spark, data)
    assert len(STAGES) == 5 and 500 < encoded.count() < 1000 and encoded.where("n_tokens is null").count() == 0
    # the model uses U+2581 for spaces, so only texts that hold it may come back changed
    marked = spark.read.parquet(table_path(data, "documents")).where(F.col("text").contains("\u2581")).select("doc_id")
    assert encoded.where("restored is null or not restored").join(marked, "doc_id", "left_anti").count() == 0
