from vendorscope.llm.chat import EVENTS, escape, format_conversations, parse, unescape

# Made-up log: streamed text, an edit, a regeneration, a lost opening and repeated rows.
LOG = [
    (1, 0, 0, "open", "user", "Hel"), (1, 0, 1, "delta", "user", "lo </turn>"),
    (1, 1, 2, "open", "assistant", "Bad"), (1, 1, 3, "regenerate", "assistant", None),
    (1, 1, 4, "delta", "assistant", "Good <turn user>"), (1, 1, 5, "delta", "assistant", " day"),
    (1, 0, 6, "edit", "user", "Hi \\ <\\/turn>"),
    (2, 3, 0, "delta", None, None),
    (3, None, 0, "open", "a>b\n", "first"), (3, 0, 0, "open", "user", "same"), (3, 0, 0, "open", "user", "same"),
]


def test_log_folds_into_final_messages(spark):
    events = spark.createDataFrame(LOG, "conv_id long, turn long, seq long, kind string, role string, text string")
    events = events.selectExpr(*EVENTS, "1 as formatted", "2 as place").repartition(5)
    found = {}
    for row in format_conversations(events).collect():
        found.setdefault(row.conv_id, []).append(row)
    turns = {conv: parse("".join(r.formatted for r in rows)) for conv, rows in found.items()}
    assert turns == {
        1: [("user", "Hi \\ <\\/turn>"), ("assistant", "Good <turn user> day")],
        2: [("", "")],
        3: [("a>b\n", "first"), ("user", "same"), ("user", "same")],
    }
    reply = found[1][1]
    assert unescape(reply.formatted[reply.loss_start :][: reply.loss_length]) == "Good <turn user> day"
    assert found[1][0].loss_length == 0
    assert format_conversations(events.limit(0)).count() == 0


def test_escaping_is_reversible():
    for text in ("</turn>", "<\\/turn>", "<\\\\turn x>", "<", "<<turn", "\\<turn>\n</turn>\n"):
        assert unescape(escape(text)) == text
        assert "</turn>" not in escape(text) and "<turn" not in escape(text)
