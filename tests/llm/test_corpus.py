"""Corpus operators on small made-up texts, compared with brute-force versions.

The rows hold what real corpora hold too: null and empty texts, blanks only,
ties, repeated rows, other scripts, and columns named like results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from casemart.llm import jobs
from casemart.llm.decontamination import find_benchmark_text, remove_benchmark_text
from casemart.llm.language_id import identify_language, train_language_model
from casemart.llm.language_model import score_texts
from casemart.llm.near_duplicates import near_duplicates
from casemart.llm.packing import pack, pack_documents
from casemart.llm.personal_data import find_personal_data, redact_personal_data
from casemart.llm.quality import filter_quality
from casemart.llm.repeated_text import remove_repeated_text
from casemart.llm.token_counts import count_tokens
from casemart.llm.toxicity import score_toxicity, train_toxicity_model

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double, id long, bucket string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abdeghilmnorstu") for _ in range(RANDOM.randint(2, 8))) for _ in range(300)]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(words: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + RANDOM.choice(["", "", "", ",", "."]) for _ in range(words))


def _texts() -> list[str | None]:
    base = _prose(120)
    near = [" ".join(w if k % 61 != n else "changed" for k, w in enumerate(base.split())) for n in range(12)]
    odd = [None, "", " \n\t ", "a", "one two three", "ONE two\nthree", "漢字 かな é ß", "x" * 5000, "a b " * 900, "<|endoftext|> \x00 end"]
    return [*odd, base, base, *near, *(_prose(n) for n in (7, 30, 80, 200, 1500))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, "s", -1, -1.0, 7, "b") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _lowered(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_tokens_equal_the_library(docs):
    import sentencepiece

    file = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = count_tokens(docs, file, limit=100).collect()
    assert {(r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in got} == {
        (i, len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 100) for i, t in texts.items()}


def test_tokens_of_unbroken_texts_equal_the_library(spark):
    import sentencepiece

    file = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    own = random.Random(2)
    texts = ["x\u2581  y", "\u2581", " \u2581a\u2581 b", "=" * 20_001, "ab" * 3000 + "=" * 977, "漢字かな交じり文を書く" * 400]
    for letters in ("=-", "abcde", "the in\u2581on", "éß漢字かな=", "= \u2581a", "0123456789,."):
        texts += ["".join(own.choice(letters) for _ in range(own.choice([3, 47, 49, 97, 700, 4000]))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, file).collect()}
    assert got == {i: len(library.encode(t)) for i, t in enumerate(texts)}


def test_quality_counts(docs):
    for row in filter_quality(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        words = WORD.findall(row["text"] or "")
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        again = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(8)}
        lines = [x for x in (row["text"] or "").split("\n") if WORD.search(x)]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row["text"] or "")), len(lines) - len(set(lines)), len(again)
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert row["base_failed"] == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_quality_of_small_sources(spark):
    # Made-up prose, and texts full of symbols that are alone or a majority in their source.
    rows = [(i, _prose(60), "en", "large" if i < 150 else f"small{i % 20}") for i in range(200)]
    rows += [(1000 + i, " ".join(f"##{w}" for w in _prose(60).split()), "en" if i < 4 else "xx", f"new{i // 2}") for i in range(6)]
    kept = {r["doc_id"]: r["kept"] for r in filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert kept == {i: i < 1000 for i, *_ in rows}


def test_near_copies_meet_in_one_component(docs):
    sets = {}
    for row in docs.collect():
        words = WORD.findall(_lowered(row["text"]))
        sets[row["doc_id"]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    part = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), part[i], part[i] == i) for i, s in sets.items()}


def test_benchmark_text_is_found_and_removed(spark, docs):
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    long = max((t for t in texts.values() if t), key=lambda t: len(t.split())).split()
    items = [("a", " ".join(long[40:55])), ("b", "one, two THREE!"), ("c", None), ("d", "!"), ("e", "never seen words here"), ("b", "one, two THREE!")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    windows = {}
    for name, text in items:
        words = word.findall(_lowered(text))
        for k in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[k : k + 10]), set()).add(name)
    for row in find_benchmark_text(docs, benchmark).collect():
        words, hit, names = word.findall(_lowered(texts[row["doc_id"]])), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(names))
        assert row["items_sha256"] == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    cleaned = remove_benchmark_text(docs, benchmark)
    assert cleaned.columns == docs.columns
    assert find_benchmark_text(cleaned, benchmark).where("contaminated").isEmpty()


def test_a_benchmark_in_parts_gives_the_same_rows(spark, docs, monkeypatch):
    from casemart.llm import decontamination

    texts = [r["text"] for r in docs.collect() if r["text"] and len(r["text"].split()) > 20]
    items = [(f"i{n}", " ".join(t.split()[n % 7 : n % 7 + 12])) for n, t in enumerate(texts)] + [("i0", "one two"), (None, "two three"), ("z", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    clashing = docs.withColumn("hit_words", docs["id"])
    whole = [sorted(map(str, f(clashing, benchmark).collect())) for f in (find_benchmark_text, remove_benchmark_text)]
    monkeypatch.setattr(decontamination, "PART_BYTES", 400)
    parts = [sorted(map(str, f(clashing, benchmark).collect())) for f in (find_benchmark_text, remove_benchmark_text)]
    assert parts == whole and "n_items=2" in str(whole[0])


def test_packing_returns_every_token_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    pieces = pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.tiktoken"), size=64).collect()
    for row in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        assert b"".join(p["ids"] for p in own) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert [p["start"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert sequences.get(p["sequence_id"], 0) == p["offset"]
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 64


def test_packing_leaves_one_window_with_room():
    lengths = [RANDOM.randint(1, 3000) for _ in range(500)]
    windows = pack(lengths, 1024)
    assert len(windows) == -(-sum(lengths) // 1024)


def test_personal_data(spark):
    # Made-up personal data from ranges reserved for documentation.
    texts = ["mail jo.doe@example.com or +1 (555) 555-0100 now", "card 4000 0000 0000 0002, host 192.0.2.44", "version 3.0 of 2019, 4000 0000 0000 0001",
             "call me at 555-010-4477 after lunch", None, "", "a@b", "é " + "1" * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in find_personal_data(docs).collect()}
    assert got[0]["spans"] == "email:5:23,phone:27:44"
    assert got[1]["spans"] == "card:5:24,ip:31:41"
    assert got[3]["spans"] == "phone:11:23" and got[3]["n_phone"] == 0
    assert all(got[i]["spans"] == "" for i in (2, 4, 5, 6, 7))
    redacted = {r["doc_id"]: r["text"] for r in redact_personal_data(docs).collect()}
    assert redacted[0] == "mail <email> or <phone> now"
    assert redacted[4] is None and redacted[7] == texts[7]


def test_addresses_with_the_at_sign_spelt_out(spark):
    # Made-up addresses in domains reserved for documentation; no text has a digit or an at sign.
    texts = ["contact sales (at) example.net for prices", "send it to kim.lee[at]example.org please", "send it to kim.lee(AT)example.org please",
             "look (at) this [at] once", "(at"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r["doc_id"]: r["text"] for r in redact_personal_data(docs).collect()}
    assert redacted == {0: "contact <email> for prices", 1: "send it to <email> please", 2: "send it to <email> please", 3: texts[3], 4: texts[4]}


def test_repeated_text_keeps_the_first(spark):
    shared = "the same long line stands in several texts here, and nobody would have written it twice by chance, would they? No."
    texts = [f"First of all.\n{shared}\nThen more.", f"{shared.upper()}\n\nnew words", None, "", f"é\n  {shared}", f"It says: {shared}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in remove_repeated_text(docs).collect()}
    assert got[0]["text"] == texts[0] and not got[0]["removed"]
    assert got[1]["text"] == "\n\nnew words" and got[1]["removed"][0].asDict() == {"start": 0, "end": len(shared)}
    assert got[2]["text"] is None and got[3]["text"] == "" and got[4]["text"] == "é\n  " and got[5]["text"] == texts[5]


def _without_repeats(texts: dict, least: int) -> dict:
    """Lines to remove from each text, by comparing all runs of lines as lists of words."""
    found, firsts = [], {}
    for doc, text in sorted(texts.items()):
        lines = [(m.start(), WORD.findall(_lowered(m[0]))) for m in re.finditer("[^\n]+", text or "")]
        lines = [(at, words) for at, words in lines if words]
        for i, (_, own) in enumerate(lines):
            runs = [(i, i + 1, "alone")] if len(own) >= least else []
            if not runs:
                count = lambda a, b: sum(len(words) for _, words in lines[a:b])
                runs += [(i, k, "after") for k in range(i + 1, len(lines) + 1) if count(i, k) >= least][:1]
                runs += [(k, i + 1, "before") for k in range(i, -1, -1) if count(k, i + 1) >= least][:1]
            for a, b, side in runs:
                key = side, *(w for _, words in lines[a:b] for w in words)
                firsts.setdefault(key, (doc, i))
                if firsts[key] != (doc, i):
                    found += [(doc, at) for at, _ in lines[a:b]]
    return {doc: sorted({at for d, at in found if d == doc}) for doc in texts}


@pytest.mark.parametrize("least", [1, 4, 9])
def test_repeated_text_equals_brute_force(spark, least):
    own = random.Random(least)
    # Made-up lines from few words, so that lines and runs of lines repeat often.
    line = lambda: " ".join(own.choice(["a", "B", "b", "é"]) for _ in range(own.choice([0, 1, 2, 3, 5, 9])))
    stock = [line() for _ in range(12)]
    texts = {i: "\n".join(own.choice(stock) if own.random() < 0.7 else line() for _ in range(own.randrange(9))) for i in range(150)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: [x["start"] for x in r["removed"]] for r in remove_repeated_text(docs, least).collect()}
    assert got == _without_repeats(texts, least) and any(got.values())


def test_short_lines_go_with_their_passage(spark):
    passage = "It rained.\nThe river rose over the old bridge again.\nWe left.\nNobody in town had seen such a flood.\nSo it was."
    menu = "Home\nAbout us\nContact\nNews and more"
    texts = [f"{menu}\nOne story of many that were told here.\n{passage}", f"{menu}\nAnother day began with quite different things.\n{passage}",
             "We left.\nThis text has nothing else that any other has.\nWe left."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_repeated_text(docs, 6).collect()}
    assert got[0] == texts[0] and got[2] == texts[2]
    assert got[1].split() == "Another day began with quite different things.".split()


@pytest.mark.parametrize("size", [5, 8])
def test_quoted_passages_go_from_within_lines(spark, size):
    own = random.Random(size)
    # Made-up passages, quoted whole or in part at any place in other made-up lines.
    word = lambda: "".join(own.choice("abcdeé") for _ in range(4))
    stock = [[word() for _ in range(14)] for _ in range(8)]
    texts = {}
    for doc in range(120):
        parts = [[word() for _ in range(own.randrange(6))] + own.choice(stock)[own.randrange(6) :] for _ in range(own.randrange(4))]
        texts[doc] = "".join(w + own.choice("     \n") for part in parts for w in part)
    firsts = {}
    for doc, text in texts.items():
        found = WORD.findall(text)
        for k in range(len(found) - size + 1):
            firsts.setdefault(tuple(found[k : k + size]), doc)
    expected = {}
    for doc, text in texts.items():
        found = WORD.findall(text)
        gone = {k + i for k in range(len(found) - size + 1) if firsts[tuple(found[k : k + size])] < doc for i in range(size)}
        expected[doc] = [w for k, w in enumerate(found) if k not in gone]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = remove_repeated_text(docs, 1000, passage_words=size).collect()
    assert {r["doc_id"]: r["text"].split() for r in rows} == expected
    assert sum(len(r["removed"]) for r in rows) > 100
    for row in rows:
        left, at = "", 0
        for place in row["removed"]:
            left, at = left + texts[row["doc_id"]][at : place["start"]], place["end"]
        assert left + texts[row["doc_id"]][at:] == row["text"]


def test_word_scores(docs):
    import math
    from collections import Counter

    training = F.col("doc_id") % 3 != 0
    rows = docs.collect()
    counts, texts = Counter(), 0
    for row in rows:
        if row["doc_id"] % 3:
            counts.update(WORD.findall(_lowered(row["text"] or "")))
            texts += 1
    size, kinds = sum(counts.values()) + texts, len(counts) + 1
    got = {r["doc_id"]: r for r in score_texts(docs, training).collect()}
    assert set(got) == {r["doc_id"] for r in rows}
    for row in rows:
        words = WORD.findall(_lowered(row["text"] or ""))
        base = sum(math.log10((n + 1) / (size + kinds + 1)) for n in [*(counts[w] for w in words), texts])
        found = got[row["doc_id"]]
        assert found["n_tokens"] == len(words) + 1 and found["train_tokens"] == size
        assert found["n_known"] == 1 + sum(counts[w] > 0 for w in words)
        assert found["base_score"] == pytest.approx(base) and found["score"] < 0


def test_text_scores_use_every_context(spark):
    import math
    from collections import Counter, defaultdict

    # Made-up letters, so that there are far more contexts than any small table holds.
    own = random.Random(3)
    texts = ["".join(own.choice("abcdefghijklmnop é") for _ in range(n)) for n in (90_000, 40_000, 3000, 40, 0)]
    texts += [texts[0][70_000:72_000], "zebra"]
    seen = defaultdict(Counter)

    def places(text):
        data = bytes(5) + text.encode() + b"\0"
        return [(data[k - 5 : k], data[k]) for k in range(5, len(data))]

    for text in texts[:2]:
        for context, symbol in places(text):
            for k in range(6):
                seen[context[k:]][symbol] += 1

    def share_of(context):
        shorter = share_of(context[1:]) if context else lambda s: 1 / 256
        counts = seen.get(context)
        if not counts:
            return shorter
        all = sum(counts.values()) + len(counts)
        left = 1 - sum(map(shorter, counts))
        return lambda s: counts[s] / all if s in counts else len(counts) / all * shorter(s) / left

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["score"] for r in score_texts(docs, F.col("doc_id") < 2).collect()}
    for i in range(2, len(texts)):
        assert got[i] == pytest.approx(sum(math.log10(share_of(c)(s)) for c, s in places(texts[i])), rel=1e-5)


def test_classifiers_on_held_out_documents(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = jobs.languages(spark, folder).where("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_rare_languages_are_learned(spark):
    # Made-up words; the second language has 6 of 3,006 documents, far fewer than a small sample would meet.
    own = random.Random(9)
    text = lambda letters: " ".join("".join(own.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text("abcdefgh"), "common") for i in range(3000)] + [(i, text("qrstuvwx"), "rare") for i in range(3000, 3006)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(0, text("abcdefgh")), (1, text("qrstuvwx"))], "doc_id long, text string")
    found = identify_language(new, train_language_model(docs, rows=50)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {0: "common", 1: "rare"}


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    for result in (
        count_tokens(none, jobs.tokenizer_file("piece_bpe_32k.model")), filter_quality(none), near_duplicates(none),
        find_benchmark_text(none, benchmark), pack_documents(none, jobs.tokenizer_file("byte_bpe_50k.tiktoken")), find_personal_data(none),
        remove_repeated_text(none), score_texts(none, F.lit(True)), identify_language(none, train_language_model(none)),
        score_toxicity(none, train_toxicity_model(none, labels)),
    ):
        assert result.isEmpty()
    # Nothing to learn from, but something to judge.
    assert identify_language(docs, None).where("lang_pred <> 'und'").isEmpty()
    assert score_toxicity(docs, train_toxicity_model(none, labels)).where("predicted = 1").isEmpty()
