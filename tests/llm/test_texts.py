"""Quality rules, personal data and page texts.  All names, addresses and numbers are made up for the tests."""

import re

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import documents, prose

from clickmart.llm import quality
from clickmart.llm.main_text import main_text
from clickmart.llm.personal_data import IDENTIFIERS, disclosing_words, identifiers, passes_luhn, personal_data, without

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@given(st.lists(st.sampled_from("a b b a b c\nc a b".split(" ")), max_size=30))
def test_repeated_words(words):
    text = " ".join(words)
    own = text.split()
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert quality.Text(text).repeated_words == len(covered)


def test_cascade_verdict_does_not_depend_on_order(spark):
    junk = " ".join(f"{w}###" for w in prose(9, 100).split())
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame([(90, junk), (91, prose(8, 90).upper())], "doc_id long, text string"))
    rules = quality.order_rules(docs, "text", quality.CONTENT_RULES, fraction=1.0)
    assert {r.name for r in rules} == {r.name for r in quality.CONTENT_RULES}
    verdicts = [
        {(r.doc_id, r.q.kept) for r in docs.select("doc_id", quality.quality_measures(F.col("text"), order).alias("q")).collect()}
        for order in (rules, rules[::-1])
    ]
    assert verdicts[0] == verdicts[1]
    assert {i for i, kept in verdicts[0] if kept} == {1, 2, 3, 4, 10, None}


@given(st.text(st.sampled_from("a1.@-+ ()25%\n"), max_size=40))
def test_identifiers_are_those_of_plain_patterns(text):
    plain = []
    for kind, form in enumerate(FORMS.values()):
        for m in re.finditer(form, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(x) < 256 for x in m[0].split(".")) if kind == 1 else None, 14 <= len(digits) <= 19 and passes_luhn(digits), 10 <= len(digits) <= 15]
            plain += [(m.start(), kind, m.end())] * bool(good[kind])
    assert identifiers(text) == sorted(plain)


def test_words_that_give_an_identifier_away(spark):
    told = [(i, f"{prose(i, 30)} Quillfeather writes as q.feather@example.org {prose(-i, 30)}") for i in range(1, 6)]
    copies = [(20 + i, f"{prose(99, 60)} call +1 (555) 555-0100 now") for i in range(5)]
    docs = spark.createDataFrame([*told, *copies, (50, "Ask Quillfeather."), (51, None), (52, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(docs).withColumn("clean", without(F.col("text"), F.col("personal_data"))).collect()}
    assert found[50].clean == "Ask [WORD]."
    assert "[EMAIL]" in found[1].clean and "Quillfeather" not in found[1].clean
    assert [s.kind for s in found[20].personal_data] == ["phone"]  # copies prove nothing
    assert found[51].clean is None and found[52].clean == ""
    assert {s.kind for r in found.values() for s in r.personal_data} <= {*IDENTIFIERS, "word"}


def test_copies_do_not_outweigh_independent_documents(spark):
    told = "Quillfeather writes as q.feather@example.org"
    copies = []
    for i in range(300):  # each with one word of its own
        words = prose(7, 120).split()
        words[i % 120] = f"own{i}"
        copies.append(f"{' '.join(words)} {told} {{}}")
    one_origin = [text.format("or Thimblewick").replace("q.feather", "t.wick") for text in copies]
    others = [f"{prose(100 + i, 60)} {told}" for i in range(2)]
    texts = [*(text.format("") for text in copies), *one_origin, *others]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.word for r in disclosing_words(docs, "text").collect()}
    assert "quillfeather" in found and "thimblewick" not in found


def test_short_names_and_codes_give_an_identifier_away(spark):
    told = [(i, f"{prose(i, 60)} Kim, 金秀賢, K-48213: kim.k@example.org") for i in range(1, 6)]
    long = "x" * 50_000 + " " + "7" * 50_000
    docs = spark.createDataFrame([*told, (50, "Ask Kim (金秀賢) about K-48213."), (51, long)], "doc_id long, text string")
    found = {r.doc_id: r.clean for r in personal_data(docs).select("doc_id", without(F.col("text"), F.col("personal_data")).alias("clean")).collect()}
    assert re.fullmatch(r"Ask \[WORD\] \(\[WORD\]\) about (K|\[WORD\])-\[WORD\]\.", found[50])
    assert found[51] == long


PAGE = """<html><head><title>T</title><script>var x = "<p>no</p>";</script></head><body>
<div><a href="/">Home</a> <a href="/n">News</a></div><div class="cookie-notice">We use cookies, as everyone does, and ask you to agree.</div>
{before}<h1>A  headline</h1><p>First &amp; longest paragraph, {words} with a <b>bold</b>&nbsp;word.</p><aside>Aside</aside><p>Short.</p><p>{words}</p>{after}
<section class="comments"><p>Reader: {words}</p></section><footer>Imprint</footer></body></html>"""


def test_article_of_a_page():
    words = " ".join(["word"] * 40)
    expected = f"A headline\nFirst & longest paragraph, {words} with a bold word.\nShort.\n{words}"
    assert main_text(PAGE.format(before="<article>", after="</article>", words=words)) == expected
    assert main_text(PAGE.format(before="<div id=content>", after="</div>", words=words)) == expected


def test_elements_without_closing_tags():
    words, more = " ".join(["word"] * 40), " ".join(["more"] * 40)
    assert main_text(f'<ul><li class="menu-item">Home<li class="menu-item">News</ul><p>{words}') == words
    assert main_text(f'<p class="cookie-notice">Text<p>{words}') == words
    table = f'<table><tr><td class="ad">Buy<td>{more}<tr class="ad"><td>Buy</table>'
    assert main_text(f"<article><p>{words}{table}<dl><dt class=ad>x<dd>{words}</dl></article>") == f"{words}\n{more}\n{words}"


def test_teasers_in_article_elements():
    words = " ".join(["word"] * 40)
    text = f'<div class="post-content"><p>{words}</p><p>{words}</p></div>'
    assert main_text(f'{text}<aside><article class="card"><p>Teaser</p></article></aside>') == f"{words}\n{words}"
    assert main_text(f'{text}<article class="card"><p>Teaser</p></article>').startswith(f"{words}\n{words}")


def test_links_that_belong_to_the_text():
    words, link = " ".join(["word"] * 40), '<a href="/x">Link</a>'
    assert main_text(f"<h1>{link}</h1><p>{words}</p><p>{link}</p>") == f"Link\n{words}\nLink"
    listed = f"<ul>{f'<li>{link}</li>' * 4}</ul>"
    assert main_text(f"{listed}<div><p>{words}</p>{listed}<p>The end.</p></div>{listed}") == "\n".join([words, *["Link"] * 4, "The end."])


def test_doubtful_names_leave_out_only_what_is_short():
    words = " ".join(["word"] * 40)
    assert main_text(f'<div class="elementor-widget-container"><p>{words}</p></div>') == words
    page = f'<article><p>{words}</p><section class="related-work"><p>{words}</p></section><div class="social">Share this</div></article>'
    assert main_text(page) == f"{words}\n{words}"


def test_wrappers_are_not_what_they_are_called():
    words = " ".join(["word"] * 40)
    for wrapper in ("form", "div class=navbar-offset", "div class=cookies-accepted"):
        tag = wrapper.split()[0]
        page = f"<{wrapper}><nav>Menu</nav><article><h1>Title</h1><p>{words}</p></article><div class=comments><p>{words} I say</p></div></{tag}>"
        assert main_text(page) == f"Title\n{words}"
    assert main_text(f"<article><p>{words}</p></article><form><p>{words}</p></form>") == words


def test_text_that_nothing_marks_is_left_out_by_its_distribution():
    words = " ".join(["word"] * 40)
    menu, end = "<div><div>Home</div><div>News</div><div>Shop</div></div>", "<div><div>Terms</div><div>Help</div></div>"
    assert main_text(f"{menu}<div><p>{words}</p><p>Short.</p><p>{words}</p></div>{menu}{end}") == f"{words}\nShort.\n{words}"


def test_paragraphs_around_headings_and_imprints_stay():
    words = " ".join(["word"] * 40)
    assert main_text(f"<div><p>{words}</p><h1>Title</h1><p>{words}</p><p>Copyright {words}</p><p>© Someone</p></div>") == (
        f"{words}\nTitle\n{words}\nCopyright {words}"
    )


def test_odd_pages():
    assert main_text(f"&#{'9' * 5000}; &#x{'f' * 5000}; &#{'0' * 5000}65;") == "\ufffd \ufffd A"
    assert [main_text(page) for page in (None, "", "<p></p>", "<script>only", "plain &lt;text&gt;")] == ["", "", "", "", "plain <text>"]
    assert main_text('<div class="ad">never closed<article><p>Text</p></article>') == "Text"
    assert main_text('<a "' * 20_000) == ""


def test_odd_input_of_personal_data(spark):
    zeros = "0" * 5000
    rows = [(1, f"from {zeros}.{zeros}.0.{zeros}9 on", "mine"), (2, None, None), (3, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, personal_data string")
    found = {r.doc_id: [tuple(span) for span in r.personal_data] for r in personal_data(docs).collect()}
    assert found == {1: [("ip", 5, 5 + 15_005)], 2: [], 3: []}
    assert personal_data(docs.limit(0)).count() == 0


def test_words_count_as_near_however_long_they_are(spark):
    # Addresses and names are made up for this test.
    filler = ["b" * 300, "c" * 300]
    texts = [f"Quillon {' '.join(w + str(i) for w in filler)} q@example.org {i}" for i in range(5)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert all(("word", 0, 7) in map(tuple, r.personal_data) for r in personal_data(docs).collect())
