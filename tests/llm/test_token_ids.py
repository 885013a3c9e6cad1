import os

import numpy as np
from tokenizers import Tokenizer

from scanpanel.llm.token_files import id_counts, read_token_files, token_ids, write_token_files
from scanpanel.llm.tokens import Encoder, encoder, tokenizer_text


def test_token_files_hold_what_the_tokenizer_says(spark, scratch):
    """Two-byte ids, counted on the way, come back as the plain tokenizer's ids, odd texts included."""
    texts = {1: "Plain words, twice: plain words.", 2: None, 3: "", 4: "  \n ", 5: "ünï ☀ çode", 6: "word " * 5000, 7: "Plain words, twice: plain words."}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, ids int")
    ids, counts, kind = token_ids(docs, end_id=2)
    assert kind == "<u2"
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, id_counts(ids, kind).collect()))
    write_token_files(ids, f"{scratch}/files", counts, kind)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    found = read_token_files(spark, f"{scratch}/files").orderBy("start").collect()
    assert {r["doc_id"]: np.frombuffer(r["ids"], dtype="<u4").tolist() for r in found} == want
    assert [r["start"] for r in found] == np.cumsum([0, *(len(want[r["doc_id"]]) for r in found)]).tolist()[:-1]


def test_words_are_remembered_from_one_task_to_the_next():
    first = encoder(tokenizer_text())
    ids = first(["Remembered words."])
    assert encoder(tokenizer_text()) is first and first(["Remembered words."]) == ids


def test_a_word_is_encoded_once_whatever_its_case_and_marks():
    encode, plain = Encoder(tokenizer_text()), Tokenizer.from_str(tokenizer_text())
    texts = ["Straße straße, STRASSE strasse?! Strasse...", "\tstraße;\v(strasse) İs is \r\n ÿ'", "x," * 3 + " x&&& X***"]
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    learned = []
    encode._learn, learn = (lambda words: (learned.extend(words), learn(words))), encode._learn
    encode(["Garden garden, GARDEN garden?! (garden)", "garden."])
    assert [w for w in learned if "garden" in w.lower()] == ["garden", "(garden)"]


def test_no_documents_give_empty_files(spark, scratch):
    write_token_files(*_with_path(token_ids(spark.createDataFrame([], "doc_id long, text string")), f"{scratch}/files"))
    assert read_token_files(spark, f"{scratch}/files").count() == 0


def _with_path(tokens, path):
    ids, counts, kind = tokens
    return ids, path, counts, kind
