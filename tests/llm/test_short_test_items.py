import random
import re

from scanpanel.llm.decontamination import contaminated_documents


def test_items_of_any_length_are_found_inside_documents(spark):
    """Equal to a plain search for whole items, from one word on, in texts made up for this test."""
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    texts = [words(n) for n in (0, 1, 2, 3, 4, 5, 9, 400, 900)]
    items = [words(1), words(2), texts[7][50:52], texts[7][10:13], texts[8][100:104], texts[8][-4:], texts[8][200:205], texts[7][20:45], texts[3], ["other"], []]
    docs = spark.createDataFrame([(k, " ".join(t).upper()) for k, t in enumerate(texts)] + [(99, None)], "doc_id int, text string")
    found = contaminated_documents(docs, spark.createDataFrame([(k, "\n".join(i)) for k, i in enumerate(items)], "item_id int, text string"), 1.0)
    inside = lambda item, text: re.search(rf"(^| ){' '.join(item)}( |$)", " ".join(text)) is not None
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if item and inside(item, text)}
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == sorted(want) and {(7, 2), (8, 5), (3, 8)} <= want
