"""Credentials in made-up texts; none of them is real."""

import re

from quayside.llm.secrets import mask_secrets, with_secret_spans

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KEY_ID = "AKIA" + "MADEUP0FORTEST00"
VALUE = "Zm9v" * 10
TEXTS = [None, "", "no secret here", 'é token = "abcdef012345" 日本 password:short', "token=token:abcdef",
         f"{KEY_ID} AKIASHORT {'0f' * 12} {'0f' * 11}", "API_KEY: 'x1x1x1' apikey=zzzzzz", "token = a=token = bbbbbbb",
         "password=" + "ab12" * 500, f"{VALUE} stands alone"]


def certain(text: str) -> set:
    return ({("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6}
            | {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20}
            | {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24})


def test_certain_spans_equal_a_plain_search(documents):
    rows = with_secret_spans(documents(list(enumerate(TEXTS)))).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert {(s.kind, s.start, s.stop) for s in row.secret_spans} == certain(row.text or "")


def test_weak_parts_count_only_beside_their_complement(documents):
    near, far = f"{KEY_ID} {VALUE} db.example.org:5432", f"{KEY_ID} {'x ' * 200}{VALUE}"
    kinds = {r.doc_id: [s.kind for s in r.secret_spans]
             for r in with_secret_spans(documents([(1, near), (2, far), (3, "see db.example.org:5432")])).collect()}
    assert kinds == {1: ["access", "secret", "endpoint"], 2: ["access"], 3: []}


def test_masks_leave_everything_else(documents):
    docs = documents([(1, f"a {KEY_ID} b token={'0f' * 12} c"), (2, None), (3, "plain"), (3, "plain")])
    docs = docs.withColumnRenamed("source", "secret_spans").withColumnRenamed("lang", "weak")
    masked = mask_secrets(docs)
    assert masked.columns == docs.columns
    assert sorted((r.doc_id, r.text or "-", r.weak) for r in masked.collect()) == [
        (1, "a [secret] b [secret] c", "en"), (2, "-", "en"), (3, "plain", "en"), (3, "plain", "en")]
    assert mask_secrets(docs.limit(0)).count() == 0


def test_very_long_texts_and_very_many_spans(documents):
    """Dots that look like a host without end, and a hundred thousand made-up credentials."""
    dots = "user_id=abc123 " + "a." * 1_000_000 + "b"
    pair, count = f"user_id=abc {VALUE} token=abcdef1 ", 34_000
    docs = documents([(1, dots), (2, pair * count), (3, "x " * 500_000 + f"{KEY_ID} {VALUE}")])
    found = {r.doc_id: r.secret_spans for r in with_secret_spans(docs).collect()}
    assert [len(found[k]) for k in (1, 2, 3)] == [0, 3 * count, 2]
    assert [(s.kind, s.start % len(pair)) for s in found[2][-3:]] == [("identifier", 0), ("secret", 12), ("assign", 53)]
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[1] == dots and masked[2] == "[secret] [secret] [secret] " * count
    assert masked[3] == "x " * 500_000 + "[secret] [secret]"
