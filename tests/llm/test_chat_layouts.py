import json

from scanpanel.llm.chat import canonical_turns


def test_common_layouts_are_read_whatever_else_a_record_holds(spark):
    """Chat records made up for this test."""
    both = [("user", "hi"), ("assistant", "yes")]
    messages = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]
    parts = [{"role": "user", "content": [{"type": "text", "text": "h"}, {"type": "image", "url": "u"}, "i"]}, messages[1]]
    cases = [
        ({"id": 7, "messages": messages, "meta": {"a": [1]}}, "messages", both),
        ({"prompt": "hi", "messages": messages}, "messages", both),
        ({"messages": parts}, "messages", both),
        ({"messages": []}, "messages", []),
        ({"messages": [{"role": "user", "content": None, "name": "x"}]}, "messages", [("user", "")]),
        ({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}], "id": "a"}, "conversations", both),
        ({"instruction": "hi", "output": "yes"}, "instruction", both),
        ({"instruction": "h", "input": "i", "output": "yes", "source": 1}, "instruction", [("user", "h\n\ni"), both[1]]),
        ({"prompt": "hi", "response": "yes", "score": 0.5}, "prompt", both),
        ({"instruction": "hi"}, None, None),
        ({"messages": [{"content": "hi"}]}, None, None),
        ([1], None, None),
    ]
    rows = [(k, json.dumps(record)) for k, (record, _, _) in enumerate(cases)] + [(100, None), (101, "{broken")]
    found = {r["k"]: r for r in canonical_turns(spark.createDataFrame(rows, "k int, record string")).collect()}
    for k, (_, layout, turns) in enumerate(cases):
        assert (found[k]["layout"], found[k]["turns"] and [tuple(t) for t in found[k]["turns"]]) == (layout, turns), cases[k]
        assert found[k]["problem"] == (None if layout else "unknown layout")
    assert (found[100]["problem"], found[101]["problem"]) == ("null", "no JSON") and found[101]["turns"] is None
