"""All addresses, numbers, insults and pages in these tests are made up."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from seatile.llm.language_model import backoff_scores
from seatile.llm.main_text import main_text, read_blocks
from seatile.llm.personal_data import KINDS, Span, find_personal_data, fixed_spans, learn_spans, mask, mask_personal_data, passes_luhn
from seatile.llm.sketches import changed_paragraphs, fingerprint, likeness, paragraph_digests
from seatile.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.conftest import alphanumeric


def spans_by_plain_patterns(text):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    email = re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
    ip = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    card = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    phone = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    found = [Span("email", *m.span()) for m in email]
    found += [Span("ip", *m.span()) for m in ip if all(int(x) <= 255 for x in m[0].split("."))]
    found += [Span("card", *m.span()) for m in card if 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    found += [Span("phone", *m.span()) for m in phone if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def test_fixed_patterns_equal_plain_ones_on_random_text():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("0123456789+ ().-@ab%\n", weights=[4] * 10 + [3, 3, 1, 1, 6, 2, 3, 3, 2, 1, 1], k=rng.randint(5, 60)))
        assert fixed_spans(text) == spans_by_plain_patterns(text)


def test_personal_data_is_found_and_masked(spark, documents, no_documents):
    rows = [(800, "Write to jo.doe@mail.example.com or +1 (407) 555-7710, card 4111 1111 1111 1111, host 10.2.3.4.", *[None] * 4)]
    docs = documents.unionByName(spark.createDataFrame(rows, documents.schema))
    learned = learn_spans(docs)
    found = find_personal_data(docs, learned).where("doc_id = 800").first()
    assert (found.n_email, found.n_ip, found.n_card, found.n_phone) == (1, 1, 1, 1)
    masked = mask_personal_data(docs, learned)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("doc_id = 800").first().text == "Write to <EMAIL> or <PHONE>, card <CARD>, host <IP>."
    assert find_personal_data(no_documents, learn_spans(no_documents)).count() == 0
    assert mask(None, []) is None


def test_toxic_words_are_learned_from_labels(spark, no_documents):
    rng = random.Random(8)
    plain = "morning garden water letter silver window paper winter summer bottle".split()
    rows = []
    for i in range(600):
        words = rng.choices(plain, k=40)
        if i % 5 == 0:
            words[10] = rng.choice(["blorgface", "blorghead", "snivelwit"])
        rows.append((i, " ".join(words) + ".", int(i % 5 == 0)))
    rows += [(1000, None, 0), (1001, "", None), (1001, "", 0)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    docs = labelled.select("doc_id", "text")
    model = fit_toxicity(docs, labelled.select("doc_id", "toxic").where("doc_id % 3 > 0"))
    scored = score_toxicity(docs, model).join(labelled, "doc_id").where("doc_id % 3 = 0 and toxic is not null")
    assert scored.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() == 0
    assert {r.doc_id for r in drop_toxic(docs, model).where("doc_id >= 1000").collect()} == {1000, 1001}
    untrained = fit_toxicity(docs, labelled.select("doc_id", "toxic").where("toxic = 0"))
    assert score_toxicity(docs, untrained).agg(F.max("score")).first()[0] == 0
    assert score_toxicity(no_documents, model).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_scores_equal_counts_over_all_documents(documents, texts, no_documents, order):
    words = {i: alphanumeric(t) for i, t in texts}

    def counted(own):
        return Counter(tuple(own[k : k + n]) for n in range(1, order + 1) for k in range(len(own) - n + 1))

    everywhere = sum((counted(own) for own in words.values()), Counter())
    total = sum(map(len, words.values()))
    found = {r.doc_id: r for r in backoff_scores(documents, order).collect()}
    assert len(found) == len(texts)
    for i, own in words.items():
        here, expected = counted(own), 0.0

        def others(gram):
            return everywhere[gram] - here[gram]

        for k, word in enumerate(own):
            likely = min(1, max(others((word,)), 1) / max(total - len(own), 1))
            for n in range(1, min(k, order - 1) + 1):
                context = tuple(own[k - n : k])
                both = others((*context, word))
                likely = min(1, both / others(context)) if both and others(context) else 0.4 * likely
            expected += math.log10(likely)
        assert math.isclose(found[i].log_probability, expected, abs_tol=1e-6 * max(1, len(own)))
        assert (found[i].score is None) == (not own)
    assert backoff_scores(no_documents, order).count() == 0


def paragraphs_of(text):
    return set(re.findall(r"[^\n]{1,96}\n*|\n+", text or ""))


def test_sketches_tell_what_changed(spark):
    old = "\n".join(f"line {k} of the first text" for k in range(50))
    long = "\n".join(f"{k * k} sheep" for k in range(9_000))
    rows = [
        (1, old, old), (2, old, old.replace("line 7 ", "row 7 ")), (3, old, "something else"), (4, None, ""), (5, "", "new"),
        (6, "same\n" * 2_000, "same\n" * 9), (7, long, long[:40_000] + old), (7, long, long[:40_000] + old), (None, "a", "b"),
    ]
    texts = spark.createDataFrame(rows, "id bigint, a string, b string")
    prints = texts.select("*", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    digests = [paragraph_digests(F.col(c)).alias(f"{c}_digests") for c in "ab"]
    # The smallest sketches get stuck wherever much has changed, so larger ones take over.
    found = prints.select(
        "*", *digests, likeness(F.col("x"), F.col("y")).alias("alike"),
        changed_paragraphs(F.col("a"), F.col("b"), (4, 64, 1 << 20)).alias("changed"),
        changed_paragraphs(F.col("a"), F.col("b"), (4,)).alias("stuck"),
    ).collect()
    assert len(found) == len(rows)
    for r in found:
        one, other = paragraphs_of(r.a), paragraphs_of(r.b)
        assert math.isclose(r.alike, len(one & other) / len(one | other) if one | other else 1.0)
        assert set(r.changed.removed) == set(r.a_digests) - set(r.b_digests)
        assert set(r.changed.added) == set(r.b_digests) - set(r.a_digests)
        assert (r.x == r.y) == (one == other)
    stuck = {r.id for r in found if r.stuck is None}
    assert {3, 7} <= stuck and not stuck & {1, 4, 6}


PAGE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><header>Site</header>"
    "<nav><ul><li>Menu<li>More</ul></nav><div class='ad'>Buy</div><article><h1>Head &amp; tail</h1>"
    "<p>One <b>two</b>\n three<br>four<p>five &lt;6&gt;<div class='comments'><p>nice</p></div></article>"
    "<aside>Side</aside><form>Name <input></form><footer>&copy; me</footer></body></html>"
)


def test_articles_come_without_page_furniture(spark):
    rows = [(1, "http://a.example/1", PAGE), (2, None, None), (3, "http://[bad", ""), (4, "x", "plain <b>text</b> <unclosed")]
    found = {r.page_id: (r.text, r.n_chars) for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == ("Head & tail One two three four five <6>", 39)
    assert found[2] == found[3] == ("", 0)
    assert found[4][0].startswith("plain text")


def test_parts_recurring_across_a_site_are_deleted(spark):
    frame = "<body><div><p>Welcome to our site</p><p>Call us</p></div><div><p>Story {0} begins</p><p>and ends {0}</p></div></body>"
    rows = [(i, f"http://a.example/{i}", frame.format(i)) for i in range(8)] + [(9, "http://b.example/", frame.format(9))]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story 3 begins and ends 3"
    assert found[9] == "Welcome to our site Call us Story 9 begins and ends 9"


def texts_of_pages(spark, rows):
    return {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_recurring_boxes_in_articles_are_deleted_and_quotes_kept(spark):
    page = "<article><h1>Story {0}</h1><p>A quote</p><div class='x7'><p>Read on</p><p>Tell friends</p></div><p>ends {0}</p></article>"
    found = texts_of_pages(spark, [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)])
    assert found == {i: f"Story {i} A quote ends {i}" for i in range(8)}


def test_teasers_do_not_replace_the_main_text(spark):
    story = "<p>A long story that goes on and on</p><p>and then ends</p>"
    teasers = "<article><p>Other news</p></article><article><p>More of it</p></article><article><p>And the rest</p></article>"
    related = "<article class='post related'><p>A related post that is longer than the whole story of this page, by far</p></article>"
    post = "<article class='post category-social has-sidebar'><p>Short post</p></article>"
    pages = [f"<main>{story}</main>{teasers}", f"<div>{story}</div>{teasers}", f"<main>{story}{related}</main>", f"{post}<div>Seen today</div>"]
    found = texts_of_pages(spark, [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)])
    assert found == dict.fromkeys(range(3), "A long story that goes on and on and then ends") | {3: "Short post"}


def test_templates_of_a_small_section_and_frequent_boxes_are_deleted(spark):
    rows = [(i, f"http://a.example/news/{i}", f"<p>News {i}</p>") for i in range(300)]
    rows += [(i, f"http://a.example/shop/{i}", f"<p>Closed on Sundays</p><p>Item {i}</p>") for i in range(300, 310)]
    rows += [(i, f"http://a.example/{i}/x", f"<div>Old page</div><p>An idiom</p><p>Page {i}</p>") for i in range(310, 322)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages, box_pages=12).collect()}
    assert (found[7], found[305], found[315]) == ("News 7", "Item 305", "An idiom Page 315")


def test_copies_of_a_page_are_no_template(spark):
    page = "<p>seen {1} times</p><article><div><p>Story {0}</p><p>ends</p></div></article>"
    same_text = [(i, f"http://a.example/{i}", page.format(1, 1)) for i in range(8)]
    same_url = [(i, "http://b.example/1", page.format(2, i)) for i in range(10, 18)]
    found = texts_of_pages(spark, same_text + same_url)
    assert found == {i: "Story 1 ends" if i < 10 else "Story 2 ends" for i, *_ in same_text + same_url}


def test_unclosed_elements_end_with_the_next_one():
    assert [b[0] for b in read_blocks("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table></i></div>e")] == ["a", "b", "c", "d", "e"]


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div class='content has-sidebar'><p>Story</p></div><div class=sidebar>Links</div>", "Story"),
        ("<article><div class='no-comments'><p>Story</p></div><div class='comments'>Nice</div></article>", "Story"),
        ("<p title=it's>One</p><p>Two</p><p title=that's>Three</p>", "One Two Three"),
        ("<p class=a\">One</p><p>Two</p>", "One Two"),
        ("<p title='a > b' lang=\"en\">One</p><p>a < b</p>", "One a < b"),
        ("<p>One</p><p>Two</p><a href='x", "One Two"),
        ("<p>One</p><!-- left open <p>Two</p>", "One"),
    ],
)
def test_names_and_quotes_in_tags_lose_no_text(html, text):
    assert " ".join(words for words, *_ in read_blocks(html)) == text


def test_unclosed_tags_are_read_in_one_pass():
    start = time.process_time()
    assert [b[0] for b in read_blocks("<p>One</p>" + "<a " * 200_000)] == ["One"]
    assert time.process_time() - start < 2


def test_a_repeated_id_is_compared_once(spark):
    rows = [(7, "a\nb", "a\nc"), (7, "a\nb", "a\nc"), (8, "x", "x"), (8, "x", "x")]
    changed = changed_paragraphs(F.col("a"), F.col("b")).alias("changed")
    pairs = spark.createDataFrame(rows, "id bigint, a string, b string").distinct().select("id", changed)
    assert sorted((r.id, len(r.changed.removed), len(r.changed.added)) for r in pairs.collect()) == [(7, 1, 1), (8, 0, 0)]
