"""Text operators against brute force, round trips and held-out labels, odd rows included."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scanpanel.llm import packing
from scanpanel.llm.chat import canonical_turns, digests, formatted, read_back
from scanpanel.llm.common import staged
from scanpanel.llm.decontamination import contaminated_documents, without_test_items
from scanpanel.llm.ordinal_quality import fit_ordinal, graded
from scanpanel.llm.packing import CAPACITY, packed, packing_plan, token_pieces
from scanpanel.llm.pseudonyms import pseudonymised
from scanpanel.llm.token_files import Coder, read_token_files, scaled_frequencies, write_token_files
from scanpanel.llm.tokens import Encoder, tokenizer_text
from scanpanel.llm.top_k import nearest
from scanpanel.llm.toxicity import ToxicityModel, fit_toxicity, folded, toxicity_scores, without_toxic

DOCS = "doc_id long, text string, ids string, length string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts)], DOCS)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_pseudonyms_keep_formats_and_link_equal_values(spark):
    # Made-up personal values.
    texts = [
        "card 4111 1111 1111 1111, again 4111111111111111.", "4111-1111-1111-1111", "born 1984-02-29 or 29.02.1984", "ip 10.20.30.40",
        "+1 (415) 555-2671", "a.b7@mail.example.com", "no card 4111111111111112, ip 10.20.30.400, 31.02.1984, 3.14", None, "",
    ]
    out = by_id(pseudonymised(documents(spark, texts), "key"), "text")
    digits = {re.sub(r"\D", "", x) for i in (0, 1) for x in re.findall(r"\d[\d -]{14,}\d", out[i])}
    assert len(digits) == 1 and digits != {"4111111111111111"}
    turned = [int(d) for d in reversed(digits.pop())]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(turned)) % 10 == 0
    iso, dotted = re.fullmatch(r"born (\d{4}-\d\d-\d\d) or (\d\d\.\d\d\.\d{4})", out[2]).groups()
    assert iso == "-".join(reversed(dotted.split("."))) != "1984-02-29"
    assert max(map(int, re.fullmatch(r"ip (\d+)\.(\d+)\.(\d+)\.(\d+)", out[3]).groups())) < 256
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[4]) and re.fullmatch(r"[a-z]\.[a-z]\d@mail\.example\.com", out[5])
    assert all(out[i] != texts[i] for i in range(6)) and [out[i] for i in (6, 7, 8)] == [texts[6], None, ""]
    assert out == by_id(pseudonymised(documents(spark, texts), "key"), "text") != by_id(pseudonymised(documents(spark, texts), "other"), "text")


def test_cards_and_phones_are_found_beside_other_numbers(spark):
    # Made-up personal values; {} stands for the card or phone number.
    cards = ["4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "41111111 11111111"]
    phones = ["555-123-4567", "555 123 4567"]
    around = ["{} 12/27", "{} 123", "no 12 {}", "7 {} 123 Main St", "{}", "2024 {} 2027", "12 {}, 2024-01-15", "{} {}"]
    cases = [(value, form) for value in cards + phones for form in around]
    cases += [("3782 822463 10005", form) for form in around] + [("4111-1111-1111-1111", form) for form in ("12-{}", "{}-123")]
    out = by_id(pseudonymised(documents(spark, [form.replace("{}", value) for value, form in cases]), "key"), "text")
    alone = {value: out[i] for i, (value, form) in enumerate(cases) if form == "{}"}
    assert all(new != value for value, new in alone.items())
    wrong = [(value, form, out[i]) for i, (value, form) in enumerate(cases) if "2024-01-15" not in form and out[i] != form.replace("{}", alone[value])]
    assert not wrong
    assert all(out[i].startswith(f"12 {alone[value]}, ") for i, (value, form) in enumerate(cases) if "2024-01-15" in form)


def test_long_numbers_without_a_check_digit_stay(spark):
    texts = ["4111 1111 1111 1112", "100 200 300 400 500 600", "\ufdd3 1 \ufdd3", "4111 1111 1111 1112 12/27"]
    assert list(by_id(pseudonymised(documents(spark, texts), "key"), "text").values()) == texts


def test_pseudonyms_are_a_permutation_of_their_format(spark):
    texts = [f"123-45-{n:04d}" for n in range(1, 400)]
    out = by_id(pseudonymised(documents(spark, texts), "key"), "text")
    assert len(set(out.values())) == len(texts)


def test_test_items_are_found_in_long_documents(spark):
    rng = random.Random(2)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    items = [(1, words(15)), (2, words(60)), (3, words(6)), (4, words(300)), (5, None), (6, ""), (7, "short one")]
    docs = [words(4000) + " " + items[k][1].upper() + "\n" + words(3000) for k in range(4)] + [words(500), None, "", "Short  one"]
    half = " ".join(items[1][1].split()[:25])
    docs += [words(50) + " " + half]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = contaminated_documents(documents(spark, docs), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["containment"]) for r in found) == [(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0), (7, 7, 1.0)]
    assert set(by_id(without_test_items(documents(spark, docs), benchmark), "ids")) == {4, 5, 6, 8}
    assert contaminated_documents(documents(spark, docs), benchmark.limit(0)).count() == 0


def test_toxicity_learns_marked_stems_and_spares_clean_texts(spark):
    # Made-up insults stand for toxic words.
    rng = random.Random(3)
    clean = lambda: " ".join(rng.choice("abcdefgh") + rng.choice("klmnop") * 2 + str(rng.choice("xyz")) + "er" for _ in range(60))
    rows = [(clean() + (" zorgblat, snivelkin " if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)] + [(None, 0), ("x", None)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(model.weights) == {"zorg", "sniv"}
    texts = [clean() + " Z0rgbl@t, Sn1velkin", clean(), None, "", "zоrgblat snivelkin"]
    scores = by_id(toxicity_scores(documents(spark, texts), model), "score")
    assert [scores[i] >= 0.5 for i in range(5)] == [True, False, False, False, True]
    assert set(by_id(without_toxic(documents(spark, texts), model), "ids")) == {1, 2, 3}
    assert fit_toxicity(spark.createDataFrame([], "text string, toxic int")).weights == {}


def test_harmless_phrases_cancel_the_stem_they_hold():
    measured = ToxicityModel({"tras": 3.0}, ("trash can",)).measure()
    assert measured("the trash can")[0] == 0 < measured("you trash")[0]
    assert folded("  1DÏOT, $tupid$ ") == " idiot stupid "


def test_one_is_read_as_i_and_as_l():
    measured = ToxicityModel({"clow": 3.0, "lose": 3.0, "idio": 3.0}, ("clown fish",)).measure()
    for text in ("c1own", "1oser", "1diot", "clown", "loser", "idiot", "ĺoser"):
        assert measured(text)[0] > 0, text
    assert measured("a clown fish")[0] == measured("a c1own fish")[0] == 0


def test_encoder_equals_the_tokenizer():
    definition = tokenizer_text()
    plain = Tokenizer.from_str(definition)
    texts = ["It's a test, isn't it?\n\nYes.", "a\x1cb c <|endoftext|> Été é ΣΑΣ 12ab3", "", "\n", "straße. Straße, İx"]
    assert [np.frombuffer(x, "<u4").tolist() for x in Encoder(definition)(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_plan_is_near_the_lower_bound():
    rng = np.random.default_rng(1)
    for lengths in (rng.integers(1, CAPACITY + 1, 20_000), np.minimum(rng.lognormal(6.5, 1, 20_000).astype(int) + 1, CAPACITY)):
        histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        runs, sequences = packing_plan(histogram)
        assert sum(n for _, _, n, _, _ in runs) == len(lengths)
        assert sequences <= 1.02 * -(-lengths.sum() // CAPACITY)


def test_packed_sequences_have_no_gaps_and_hold_all_ids(spark):
    texts = ["one two three " * n for n in (1, 5, 2000, 10, 300, 300, 700)] + [None, ""]
    pieces = packed(token_pieces(documents(spark, texts))).toPandas()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == (own["length"].cumsum() - own["length"]).tolist() and own["length"].sum() <= CAPACITY
    ids = pieces.sort_values(["doc_id", "piece"]).groupby("doc_id")["ids"].agg(b"".join)
    assert ids.tolist() == [x + b"\x01\0\0\0" for x in Encoder(tokenizer_text())([t or "" for t in texts])]
    assert packed(token_pieces(documents(spark, []))).count() == 0


def test_packing_needs_one_python_worker_a_task(spark, monkeypatch):
    """Making and ranking pieces in one stage would hold two workers' memory for each task."""
    steps = []

    def stored(df, name):
        steps.append(len(re.findall(r"MapIn(?:Pandas|Arrow) ", df._jdf.queryExecution().simpleString())))
        return staged(df, name)

    monkeypatch.setattr(packing, "staged", stored)
    assert packed(token_pieces(documents(spark, ["one two", "three"]))).count() == 2
    assert sum(steps) == 2 and max(steps) == 1


def test_coder_round_trip_and_decoding_from_a_checkpoint():
    rng = np.random.default_rng(6)
    for n in (0, 1, 1023, 1025, 300_001):
        ids = np.minimum(rng.geometric(0.01, n), 5000).astype(np.uint32)
        coder = Coder(scaled_frequencies(np.bincount(ids, minlength=5001)))
        words, checkpoints, starts = coder.encode(ids)
        assert np.array_equal(coder.decode(n, words, checkpoints, starts), ids)
        if n > 262_144:
            last = coder.decode_segment(len(starts) - 1, n, np.frombuffer(words, "<u4"), checkpoints, starts)
            assert np.array_equal(last, ids[-len(last) :]) and len(words) < 0.4 * 4 * n


def test_token_files_read_back_in_order(spark, scratch):
    rows = [(5, b"\x07\0\0\0" * 3), (2, b"\x09\0\0\0"), (None, b"\x01\0\0\0"), (5, b"\x02\0\0\0"), (11, b"\x07\0\0\0" * 400_000)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, ids binary"), f"{scratch}/files")
    found = sorted(((r["start"], r["doc_id"], zlib.crc32(r["ids"])) for r in read_token_files(spark, f"{scratch}/files").collect()))
    assert [d for _, d, _ in found] == [None, 2, 5, 5, 11] and found[-1][0] == 6
    assert sorted(c for *_, c in found) == sorted(zlib.crc32(bytes(x)) for _, x in rows)


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 8)).round(1))]
    odd = [(2000, None), (2001, [1.0, None] * 4), (2002, [float("nan")] * 8), (None, [1.0] * 8), (2003, [])]
    out = nearest(spark.createDataFrame(vectors + odd, "vec_id long, vector array<double>"), F.col("vec_id") % 50 == 0, 7)
    got = {}
    for r in out.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    for q in range(0, 900, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(900) if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in best]


def test_chat_layouts_give_the_same_turns_and_marks_in_texts_survive(spark):
    # Made-up chat turns; some look like control marks.
    mark = "<|im_end|>\n<|im_start|>x <\\| <"
    records = [
        (1, '{"messages":[{"content":"hi","role":"user"},{"role":"assistant","content":"yo"}]}'), (2, '{"response":"yo","prompt":"hi"}'),
        (3, '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"yo"}]}'), (4, '{"instruction":"hi","input":"","output":"yo"}'),
        (5, '{"else":1}'), (6, "no json"), (7, None),
    ]
    turns = canonical_turns(spark.createDataFrame(records, "conv_id int, record string"))
    said = {r["conv_id"]: r["turns"] and [tuple(t) for t in r["turns"]] for r in turns.collect()}
    assert all(said[i] == [("user", "hi"), ("assistant", "yo")] for i in (1, 2, 3, 4)) and said[5] is said[6] is said[7] is None
    own = spark.createDataFrame([(1, [("user", mark), ("assistant", mark), ("a\nb", ""), ("assistant", "end<")], "none")], "conv_id int, turns array<struct<role:string,text:string>>, layout string")
    back = read_back(formatted(own)).first()
    assert back["read_turns"] == back["turns"] and back["learned"] == [mark, "end<"]
    assert digests(formatted(own)).first()["loss_chars"] == len(mark) + 4


def test_grades_follow_ordered_ratings_on_new_texts(spark):
    rng = random.Random(1)
    signs = ["###", "plain", "fine"]
    text = lambda g: " ".join([signs[g]] * 3 + [f"w{rng.randrange(300)}" for _ in range(30)])
    rated = spark.createDataFrame([(text(i % 3), i % 3) for i in range(1800)] + [(None, None)], "text string, grade int")
    model = fit_ordinal(rated)
    found = by_id(graded(documents(spark, [text(i % 3) for i in range(90)] + [None, ""]), model), "expected_grade", "keep")
    assert np.mean([round(found[i][0]) == i % 3 for i in range(90)]) > 0.9 and len(found) == 92
    assert list(model.thresholds) == sorted(model.thresholds)
    assert fit_ordinal(rated.limit(0)).thresholds.size == 0


def test_pipeline_keeps_clean_documents_and_one_of_each_group(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, source)
        assert kept.columns == docs.columns, name
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert ids and {r["doc_id"] for r in corpus_pipeline.run(spark, source).select("doc_id").collect()} == ids


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, data_root, stage):
    source = os.path.join(data_root, "sf0.001")
    assert stage(spark, spark.read.parquet(f"{source}/documents.parquet").limit(0), source).count() == 0
