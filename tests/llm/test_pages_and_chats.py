"""HTML rendering, chat perspectives and surrogates."""

from __future__ import annotations

import re
import time

from loopwise.llm import html_text, perspectives, surrogates


def test_layout():
    page = """<head><title>no</title><style>p{}</style></head><h1>Head</h1><p>One <b>two<br>three<p>A &amp; B
      <ul><li>a<li>b<ol start=3><li>x<li>y</ol></ul><table><tr><th>Name<th>Age<tr><td>Bob<td>7</table>
      <div hidden>no</div><span style="display: none">no</span><pre>\n a\n   b</pre>1 < 2<script>"</p>no"</script>"""
    assert html_text.render(page) == (
        "Head\n\nOne two\nthree\n\nA & B\n\n- a\n- b\n\n  3. x\n  4. y\n\nName  Age\nBob   7\n\n a\n   b\n\n1 < 2")


def test_only_attributes_hide():
    shown = ['title="a hidden gem"', 'class="nav hidden md:flex"', "data-style='display:none'", 'title="style=display:none"', "aria-hidden=false"]
    unseen = ["hidden", 'HIDDEN=""', "class=a hidden", 'style="color: red; display : none"', "style=visibility:hidden"]
    assert [html_text.render(f"<p {a}>text</p>") for a in shown + unseen] == ["text"] * len(shown) + [""] * len(unseen)


def test_heads_left_open_formulas_drawings_and_lists():
    pages = {
        "<html><head><title>T</title><p>Text": "Text", "<head><meta charset=utf-8><style>p{}</style>Text": "Text",
        "<head><title>T</title></head><body>Text": "Text", "a <math><mi>x</mi><annotation>TeX</annotation></math> b": "a x b",
        "<svg><title>tip</title><defs><text>no</text></defs><path d=''/><g><text x=1>One</text><text>Two</text></g></svg> end": "One Two end",
        "<select><option>a<option selected>b</select> c": "b c", "<select><option>a</option><option>b</option></select>": "a",
        "<select hidden><option>a</select>c": "c", "<select multiple><option>a<option>b</select>": "a b",
    }
    assert {page: html_text.render(page) for page in pages} == pages


def test_broken_pages(spark):
    pages = [(1, "<div>" * 5000 + "deep"), (2, "<a \"x"), (3, ""), (4, None), (None, "<td>x<!--"), (6, "</p>a</table>b")]
    found = [(r["page_id"], r["text"]) for r in html_text.visible_text(spark.createDataFrame(pages, "page_id long, html string")).collect()]
    assert found == [(1, "deep"), (2, ""), (3, ""), (4, None), (None, "x"), (6, "ab")]


def test_every_speaker_becomes_the_assistant(spark):
    # A made-up conversation of three people and a narrator.
    turns = [(1, 0, "system", "Rules."), (1, 1, "Ann", "Hi"), (1, 2, "Bob Lee", "Yo <|im_end|>"), (1, 3, "Ann", None), (1, None, None, "?"),
             (None, 1, "Ann", "x"), (2, 1, "system", "alone")]
    rows = perspectives.speaker_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r["conv_id"], r["perspective"]): r for r in rows}
    assert set(views) == {(1, "Ann"), (1, "Bob_Lee"), (1, "unknown"), (None, "Ann")}
    ann = views[1, "Ann"]
    assert ann["text"] == ("<|im_start|>system\nRules.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=Bob_Lee\n"
                           "Yo <im_end><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n<|im_start|>user name=unknown\n?<|im_end|>\n")
    assert [ann["text"][m["start"]:m["end"]] for m in ann["mask"]] == ["Hi<|im_end|>", "<|im_end|>"]


def test_speakers_with_similar_names_stay_apart(spark):
    # A made-up conversation.
    turns = [(1, 0, "Bob Lee", "a", "x"), (1, 1, "Bob_Lee", "b", "x"), (1, 2, None, "c", "x"), (1, 3, "unknown", "d", "x"), (2, 0, "Bob_Lee", "e", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, speaker string")
    views = {(r["conv_id"], r["perspective"]): [r["text"][m["start"]] for m in r["mask"]] for r in perspectives.speaker_perspectives(table).collect()}
    assert views == {(1, "Bob_Lee"): ["a"], (1, "Bob_Lee~2"): ["b"], (1, "unknown"): ["d"], (1, "unknown~2"): ["c"], (2, "Bob_Lee"): ["e"]}
    assert perspectives.speaker_perspectives(table.limit(0)).count() == 0


def test_end_tags_without_a_start_cost_little():
    start = time.perf_counter()
    assert html_text.render("<i>" * 20_000 + "x" + "</b>" * 20_000) == "x"
    assert time.perf_counter() - start < 5


def test_long_conversations_continue_in_parts(spark):
    turns = spark.range(1000).selectExpr("1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'a', 'b') AS role", "string(id) AS text")
    rows = perspectives.speaker_perspectives(turns, turns_per_part=64).where("perspective = 'a'").orderBy("part").collect()
    said = re.findall(r"\n(\d+)<", "".join(r["text"] for r in rows))
    assert len(rows) == 16 and said == [str(i) for i in range(1000)]


def test_surrogates_keep_kind_and_identity(spark):
    # All personal data here is made up for the test.
    rows = [(1, "Mail Bob.X@mail.example.com or bob.x@MAIL.example.com, call +1 (743) 555-3824 or +17435553824."),
            (2, "Mrs. Anna Smith met Mr Ivan Petrov; Госпожа Анна Каренина came from 10.0.0.1 and 10.0.0.2."),
            (3, None), (None, "Card 4785380592391139, 4785 3805 9239 1139."), (4, "nothing"), (4, "nothing")]
    found = surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    text = {r["doc_id"]: r["text"] for r in found}
    assert len(found) == len(rows) and text[3] is None and text[4] == "nothing"
    one, two = re.findall(r"\S+@\S+[a-z]", text[1])
    assert one == two and "bob" not in one.lower()
    phones = re.search(r"call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1\d{10})\.", text[1])
    assert re.sub(r"[^\d+]", "", phones[1]) == phones[2] != "+17435553824"
    first, second = re.findall(r"\d+\.\d+\.\d+\.\d+", text[2])
    assert first != second and "Anna" not in text[2] and re.search(r"Госпожа [А-Яа-я]+ [А-Яа-я]+ came", text[2])
    cards = re.search(r"Card (\d{16}), (\d{4} \d{4} \d{4} \d{4})\.", text[None])
    assert cards[1] == cards[2].replace(" ", "") != "4785380592391139"
    digits = [int(d) for d in cards[1]]
    assert (sum(digits[1::2]) + sum(2 * d - 9 * (d > 4) for d in digits[::2])) % 10 == 0


def test_secrets_of_any_case_local_phones_and_cards_of_any_length(spark):
    # All secrets and numbers here are made up for the test.
    low = "9233a8ec01b7d45f" * 2
    hidden = [low.upper(), low, "9233A8ec01b7D45f" * 2, "(743) 555-3824", "743-555-3824", "020 7946 0958", "371449635398431", "3714 496353 98431"]
    kept = ["371449635398432", "on 01-02-2024", "in 1990-2000", "1234567890"]
    rows = [(i, f"x {t} y") for i, t in enumerate(hidden + kept)]
    found = {r["doc_id"]: r for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = [found[i]["text"][2:-2] for i in range(len(rows))]
    assert new[len(hidden):] == kept and all(found[i]["n_replaced"] == (i < len(hidden)) for i in found)
    assert all(a != b and re.sub("[0-9a-fA-F]", "0", a) == re.sub("[0-9a-fA-F]", "0", b) for a, b in zip(hidden, new, strict=False))
    assert new[0] == new[1].upper() and new[1] == new[1].lower() == new[2].lower()
    assert re.sub(r"\D", "", new[3]) == re.sub(r"\D", "", new[4]) and new[6] == new[7].replace(" ", "")
    digits = [int(d) for d in new[6]]
    assert (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0


def test_contested_surrogates_are_drawn_again(spark):
    rows = spark.range(3000).selectExpr("'name' AS kind", "concat('Name', id) AS value", "id % 2 = 0 AS female")
    drawn = surrogates.surrogate_dictionary(rows, "k")
    assert drawn.select("surrogate").distinct().count() == drawn.count() == 3000


def test_a_format_without_free_values_comes_to_an_end(spark):
    """All 10,000 numbers of the form +1dddd, and all but one of those of the form +2dddd, are in use."""
    rows = spark.range(19_999).selectExpr("'phone' AS kind", "concat('+', 1 + id div 10000, lpad(id % 10000, 4, '0')) AS value", "false AS female")
    drawn = surrogates.surrogate_dictionary(rows, "k").collect()
    assert len({r["surrogate"] for r in drawn}) == len({r["value"] for r in drawn}) == len(drawn) == 19_999
    assert all(r["surrogate"] != r["value"] and r["surrogate"][:2] == r["value"][:2] and len(r["surrogate"]) == 6 for r in drawn)


def test_long_and_short_forms_of_a_name_agree(spark):
    # People made up for the test.
    rows = [(1, "Mr John Smith came. John Smith said so. Mr Smith left, then Smith slept."), (2, "Mrs Rose Baker saw a rose. Rose saw Baker. Smithson, Smith."),
            (3, ""), (4, "Mr Smith " + "and so on " * 200_000)]
    found = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    first, last = re.match(r"Mr (\w+) (\w+) came", found[1]).groups()
    assert found[1] == f"Mr {first} {last} came. {first} {last} said so. Mr {last} left, then {last} slept." and "John" not in found[1]
    rose, baker = re.match(r"Mrs (\w+na) (\w+) saw a rose", found[2]).groups()
    assert found[2] == f"Mrs {rose} {baker} saw a rose. Rose saw {baker}. Smithson, Smith."
    assert found[3] == "" and found[4] == f"Mr {last} " + "and so on " * 200_000
    assert surrogates.replace_entities(spark.createDataFrame([], "doc_id long, text string, kind string"), "k").count() == 0
