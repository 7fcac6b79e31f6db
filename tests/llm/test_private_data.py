"""All personal data and secrets in these tests are made up."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm.private_data import KINDS, find_private_data, passes_luhn, pattern_spans, train_field

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                out.append((KINDS.index(kind), *match.span()))
    return out


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "1", "25", "300", "007", "+4", " ", "-", "(", ")", "b.c", "4111111111111111", "4111 1111-1111 1111", "\n", "é", "٣", "%"]), max_size=25))
def test_patterns_equal_the_plain_expressions(parts):
    text = "".join(parts)
    assert pattern_spans(text) == plain_spans(text)


def test_long_runs_take_linear_time():
    for run in ("1", "1.", "a", "a@", "+1 ", "@", "1 ", "a.", "key=", "password: ", "anna@b.c "):
        pattern_spans(run * 200_000)


def card(draw):
    digits = "4" + "".join(str(draw.randrange(10)) for _ in range(14))
    return next(digits + c for c in "0123456789" if passes_luhn(digits + c))


def value(draw, kind):
    number = lambda n: "".join(str(draw.randrange(10)) for _ in range(n))
    return {
        "email": f"{draw.choice(['kim', 'lou', 'sam'])}.{number(2)}@mail{number(1)}.example.com",
        "ip": f"10.{draw.randrange(256)}.{draw.randrange(256)}.7",
        "card": card(draw),
        "phone": f"+1 ({number(3)}) 555-{number(4)}",
        "secret": f"{draw.getrandbits(96):024x}",
        "plain": draw.choice(["version 4.0", "in 1999", f"page {number(3)}", "3.5 km", f"file {draw.choice(['kim', 'lou', 'sam'])}.{number(2)}"]),
    }[kind]


def made_up(draw, kinds=(*KINDS, "plain")):
    kind = draw.choice(kinds)
    own, filler = value(draw, kind), lambda: " ".join(draw.choice(["the", "river", "was", "calm", "and", "wide"]) for _ in range(12))
    again = own.partition("@")[0] if kind == "email" and draw.random() < 0.5 else ""
    return kind, own, f"{filler()} {'password=' if kind == 'secret' else ''}{own} {filler()} {again}"


def test_held_out_mentions_are_found_by_shape_and_by_their_like(spark):
    draw = random.Random(8)
    train = spark.createDataFrame([(i, made_up(draw)[2]) for i in range(900)], "doc_id long, text string")
    model = train_field(train)
    rows, wanted = [], {}
    for i in range(300):  # without the word that gives secrets away
        kind, own, text = made_up(draw)
        bare = text.replace("password=", "")
        rows.append((i, bare))
        name = own.partition("@")[0]
        wanted[i] = [(kind, bare.index(own))] if kind == "secret" else [(kind, bare.rindex(name))] if kind == "email" and bare.count(name) > 1 else []
    held = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: [(s.kind, s.start) for s in r.added] for r in find_private_data(held, model).collect()}
    right = sum(out[i] == wanted[i] for i in out)
    assert right >= 0.97 * len(rows)

    name = "kim.61"
    far = f"Write to {name}@mail4.example.com soon. " + "The river was calm and wide. " * 50 + f"Yours, {name} as ever."
    alone = far.replace("@mail4.example.com", "")
    first, second = find_private_data(spark.createDataFrame([(1, far), (2, alone)], "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [(s.kind, far[s.start : s.end]) for s in first.added] == [("email", name)]
    assert second.added == []


def test_names_and_secrets_without_digits_are_found(spark):
    draw = random.Random(12)
    word = lambda n: "".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(n))
    rows = []
    for i in range(600):
        name = f"{word(4)}.{word(5)}"
        rows.append((i, [f"Ask {name}@mail.example.com. The river was calm. {name} knows.", f"The password: {word(11)} and the key points of page {i}", f"In {1900 + i % 99} the secret ingredients were {i} apples"][i % 3]))
    model = train_field(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = [
        "Write to anna.berg@x.org. " + "The river was calm and wide. " * 50 + "Yours, Anna.Berg as ever.",
        "Log in with password: swordfishes today",
        "The key ingredients are salt and support; write to support@x.org",
    ]
    out = find_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [[(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.added] for r in out] == [[("email", "Anna.Berg")], [("secret", "swordfishes")], []]


def test_rare_kinds_are_learned_beside_long_tables_of_numbers(spark):
    draw = random.Random(14)
    tables = [" ".join(str(draw.randrange(10_000)) for _ in range(3000)) for _ in range(40)]
    texts = [*tables, *(f"The river was calm, password={value(draw, 'secret')} and wide" for _ in range(30))]
    model = train_field(spark.createDataFrame([(t,) for t in texts], "text string"))
    own = value(draw, "secret")
    out = find_private_data(spark.createDataFrame([(1, f"It was {own} then, on page 12")], "doc_id long, text string"), model).first()
    assert [(s.kind, s.start) for s in out.added] == [("secret", 7)]


def test_odd_rows(spark):
    rows = [(None, "a@b.cd", "x"), (None, "a@b.cd", "x"), (3, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    model = train_field(docs)
    out = find_private_data(docs, model)
    assert sorted((str(r.doc_id), len(r.base)) for r in out.collect()) == [("3", 0), ("4", 0), ("None", 1), ("None", 1)]
    assert train_field(docs.limit(0)) is None and find_private_data(docs.limit(0), None).count() == 0
