"""Operations on texts: near duplicates, leaks, licences, languages, toxicity, personal data, pages.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from batchrecon.llm import decontamination, language, licenses, near_duplicates, pages, personal_data, toxicity
from batchrecon.llm.tables import components


def _sets(texts):
    found = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        found[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    return found


def test_near_duplicates_match_all_pairs(documents, rows):
    rng = random.Random(1)
    texts = {1000: None, 1001: " \n", 1002: "a b", 1003: "A b", 1004: " "}
    shared = [f"s{i}" for i in range(40)]
    for group in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(60)]
        for copy in range(10):
            own = list(words) if group else shared + [f"u{rng.randrange(9999)}" for _ in range(15)]
            for _ in range(copy % 4):
                own[rng.randrange(len(own))] = "changed"
            texts[group * 10 + copy] = " ".join(own)
    sets, root = _sets(texts), {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    got = rows(near_duplicates.near_duplicates(documents(texts)), "doc_id", "n_shingles", "component_id", "kept")
    assert got == sorted(((i, len(sets[i]), root[i], root[i] == i) for i in texts), key=repr)
    assert near_duplicates.near_duplicates(documents({})).count() == 0


def test_sketches_estimate_similarity_for_all_sizes():
    items = np.arange(3000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for size in (1, 5, 100, 3000):
        a, b = near_duplicates.sketch(items[:size]), near_duplicates.sketch(items[size // 10 : size])
        assert abs((a == b).mean() - (size - size // 10) / size) < 0.15 and len(a) == near_duplicates.BINS


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(31)} | {(40, 40), (50, 40)}


def test_reparameterised_benchmark_questions(spark, documents, rows):
    item = "If a train covers 120 km in 3 hours, how far does it get in 120 minutes at that speed?"
    benchmark = spark.createDataFrame([(7, item, "x"), (8, None, "x"), (9, "", "x")], "item_id long, text string, doc_id string")
    docs = documents(["So: " + item + " Yes.", item.replace("120", "95"), item.replace("120", "95", 1), "If a train is late, how far does it get?", None, ""])
    assert rows(decontamination.leaks(docs, benchmark), "doc_id", "item_id", "same_values") == [(0, 7, True), (1, 7, False), (2, 7, False)]
    assert rows(decontamination.without_leaks(docs, benchmark), "doc_id") == [(3,), (4,), (5,)]
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_questions_with_added_and_dropped_words(spark, documents, rows):
    item = "On the way home Anna buys 12 red apples and then gives 5 of them to her brother, so how many does she keep?"
    changed = [item.replace("red ", "very red "), item.replace("red ", ""), item.replace("Anna", "Mary Ann"), item.replace("12", "12 kg of"),
               item.replace("and then", "and, as the sun was out and nobody at home was waiting yet, then"),
               "On the way home Anna buys 12 red apples and that is all there is to say about the day."]
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = rows(decontamination.leaks(documents([f"Well. {t} Yes, so she does keep many." for t in changed]), benchmark), "doc_id", "first_word", "agreement")
    assert [r[:2] for r in found] == [(i, 1) for i in range(5)] and all(r[2] >= 0.95 for r in found)


def test_benchmark_items_of_numbers_few_words_or_great_length(spark, documents, rows):
    rng = random.Random(3)
    long = [f"w{''.join(rng.choices('abcdefgh', k=6))}" for _ in range(1400)]
    items = ["What is 12 + 30 * 5 - 7?", "Is 91 a prime?", " ".join(long), "6 * 7"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    inserted = long[:700] + [f"new{i % 97}x" for i in range(1300)] + long[700:]
    texts = ["He asks: what is 12 + 30 * 5 - 7? Nobody knows.", "Then tell me now, is 97 a prime? It is.", " ".join(["so", *inserted, "then"]),
             "We know that 6 * 7 is 42.", "What is 11 + 31 * 4 - 8? Another question.", "The sizes are 6, 8 and 7.", "?!", items[2]]
    found = rows(decontamination.leaks(documents(texts), benchmark), "doc_id", "item_id", "first_word", "same_values")
    assert found == [(0, 0, 2, True), (1, 1, 4, False), (2, 2, 1, True), (3, 3, 3, True), (7, 2, 0, True)]


def _common(a, b):
    """How many words two lists have in common in the same order."""
    row = [0] * (len(b) + 1)
    for x in a:
        row = list(itertools.accumulate(range(1, len(b) + 1), lambda left, j: max(left, row[j], row[j - 1] + (x == b[j - 1])), initial=0))
    return row[-1]


def test_leaks_lie_between_two_plain_searches(spark, documents, rows):
    rng = random.Random(4)
    words = ["ash", "birch", "cedar", "elm", "fir", "gum", "hazel", "larch", "maple", "oak", "pine", "yew"]
    items = {i: rng.choices(words, k=rng.randrange(1, 14)) for i in range(25)}
    texts = {}
    for i in range(120):
        copy = list(items[i % 25])
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts[i] = rng.choices(words, k=rng.randrange(9)) + copy + rng.choices(words, k=rng.randrange(9))
    certain, possible = set(), set()
    for d, text in texts.items():
        for i, item in items.items():
            width = min(5, len(item))
            for at in range(len(text) - len(item) + 1):
                same = [a == b for a, b in zip(item, text[at:])]
                if sum(same) >= 0.75 * len(item) and any(all(same[j : j + width]) for j in range(len(item) - width + 1)):
                    certain.add((d, i))
            windows = {tuple(item[j : j + width]) for j in range(len(item) - width + 1)}
            if _common(item, text) >= 0.75 * len(item) and any(tuple(text[j : j + width]) in windows for j in range(len(text))):
                possible.add((d, i))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = set(rows(decontamination.leaks(documents({d: " ".join(text) for d, text in texts.items()}), benchmark), "doc_id", "item_id"))
    assert len(certain) > 60 and certain <= found <= possible


def test_license_phrases_and_edited_notices(documents, rows):
    docs = documents(["Released under the MIT License.", "x Permision is hereby granted, free of charge, to any person obtaining a copy",
                      "summit license", None, "the GNU General-Public\nLicense and MIT license"])
    assert rows(licenses.scan(docs), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels") == [
        (0, 5, 1, 3, 3, "mit", "mit"), (1, 14, 0, None, None, "", "mit"), (2, 2, 0, None, None, "", ""),
        (3, 0, 0, None, None, "", ""), (4, 8, 2, 2, 6, "gpl,mit", "gpl,mit")]
    found = [r for r in licenses.scan(docs).collect() if r.doc_id == 1][0].notices
    assert (found[0].first_word, found[0].last_word, found[0].edits) == (1, 13, 1)


def test_short_creative_commons_notices(documents, rows):
    forms = ["BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"]
    found = rows(licenses.scan(documents([f"Text. Licensed under CC {form} 4.0." for form in forms])), "doc_id", "labels", "score")
    assert found == [(i, "cc", 1.0) for i in range(6)]


def test_notices_of_more_licences(documents, rows):
    texts = {"// SPDX-License-Identifier: LGPL-2.1": "lgpl", "SPDX-License-Identifier: BSD-3-Clause": "bsd", "under CC0 1.0 Universal": "cc0",
             "the Eclipse Public License v2": "epl", "Licensed under the EUPL": "eupl", "SPDX-License-Identifier:": "", "the public library licenses": ""}
    found = rows(licenses.scan(documents(list(texts))), "doc_id", "labels")
    assert found == list(enumerate(texts.values()))


def test_many_notices_in_one_long_text_keep_their_places(documents):
    line = "Some words first. Licensed under the Apache License, Version 2.0 and so on. "
    found = licenses.scan(documents([line * 3000])).first()
    size = len(line.replace("2.0", "2 0").split())
    assert [n.first_word for n in found.notices if n.label == "apache"] == [3 + i * size for i in range(3000)]
    assert (found.n_base, found.first_word, found.last_word) == (3000, 6, 6 + 2999 * size)


def test_languages_from_letter_statistics(spark, documents, rows):
    english, spanish = "the house that stood there with the others", "la casa que estaba allí con las otras"
    labelled = spark.createDataFrame([(english, "en"), (spanish, "es"), (None, "es"), ("x", None)], "text string, lang string")
    got = rows(language.identify(documents(["those other houses there", "las otras casas", None, "12 + 3", "", "\U00010400\U00010401"]), labelled), "doc_id", "lang_pred")
    assert got[:5] == [(0, "en"), (1, "es"), (2, "und"), (3, "und"), (4, "und")]
    assert got[5][1] in ("en", "es")  # letters beyond the basic plane are letters
    assert rows(language.identify(documents(["abc"]), labelled.limit(0)), "lang_pred") == [("und",)]


def test_toxicity_ignores_who_is_mentioned(spark, documents):
    rng, rows_ = random.Random(2), []
    words = [f"word{i}" for i in range(60)]
    for i in range(400):
        toxic = i % 4 == 0
        own = rng.sample(words, 8) + (["idiot"] if toxic else []) + (["muslim"] if toxic and i % 8 == 0 else [])
        rows_.append((i, " ".join(own), int(toxic)))
    labelled = spark.createDataFrame(rows_, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.scores(documents(["you IDIOT!!", "a muslim family", None, "", "word1 word2"]), labelled, labelled).collect()}
    assert [found[i].predicted for i in range(5)] == [1, 0, 0, 0, 0] and all(0 <= r.score <= 1 for r in found.values())
    long = " ".join(f"clean{i:x}q{i * 7919 % 9973}" for i in range(400_000))  # so many words that some would share a short hash
    assert toxicity.scores(documents([long]), labelled, labelled).first().score == found[3].score
    nothing = toxicity.scores(documents(["idiot"]), labelled.limit(0), labelled).first()
    assert nothing.predicted == 0


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _passes(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return kind == "email" or 12 <= len(digits) <= 19 and luhn % 10 == 0


def test_personal_data_and_masking(documents):
    texts = ["é a@b.com_c@d.org x@1.2.3.4.5", "4111 1111 1111 1111, 4111 1111 1111 1112 1.2.3.256 01.002.3.0255", "+49 (30) 1234-567 +1 2",
             None, "", "token = 'abcdefabcdef0123456789' " * 3, "a" * 30000 + " 1" * 500 + ".a" * 9000 + "@", "plain words  only"]
    docs = documents(texts)
    found = {r.doc_id: r for r in personal_data.find(docs).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(PATTERNS.items())
                       for m in re.finditer(p, text or "") if i != 6 and _passes(kind, m[0]))
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert found[i].base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), (i, found[i].spans, listed)
        assert set(filter(None, listed.split(","))) <= set(found[i].spans.split(","))
    masked = {r.doc_id: r for r in personal_data.redact(docs).collect()}
    assert masked[0].text.startswith("é <email>") and masked[3].text is None and masked[7].text == texts[7] and masked[0].shard == "x"


def test_many_spans_in_one_text(documents):
    parts = [f"é{'x' * (i % 7)} user{i}@mail.example, +49 30 {1000000 + i} " for i in range(700)]
    text = "".join(parts)
    listed = sorted((m.start(), m.end(), kind) for kind in ("email", "phone") for m in re.finditer(PATTERNS[kind], text))
    found = personal_data.find(documents([text])).first()
    assert found.spans == ",".join(f"{kind}:{start}:{end}" for start, end, kind in listed) and found.n_email == found.n_phone == 700
    masked = re.sub(PATTERNS["phone"], "<phone>", re.sub(PATTERNS["email"], "<email>", text))
    assert personal_data.redact(documents([text])).first().text == masked


def test_names_with_accents_hyphens_and_more_parts(documents):
    names = ["José García", "Klaus Müller", "Anne-Marie Élodie Dupont", "Mary Ann Smith", "Jose\u0301 Núñez"]
    texts = [f"it is signed, dear {name}, by all of us" for name in names] + ["we saw the Old Bridge and the New Harbour there"] * 5
    found = {row.doc_id: row.spans for row in personal_data.find(documents(texts)).collect()}
    assert [found[i] for i in range(10)] == [f"name:19:{19 + len(name)}" for name in names] + [""] * 5


PAGE = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='note'>All rights</div><div class='ad'>Buy {0}</div>"
        "<article><h1>Title&nbsp;{0}</h1><p>First <b>bo</b>ld<br>line &amp; more<p>Second<script>x='</p>'</script>"
        "<div class='comments'><p>Me too</p></div></article><footer>(c)</footer></body></html>")


@pytest.mark.parametrize("marked", [True, False])
def test_page_texts(spark, rows, marked):
    page = PAGE if marked else PAGE.replace("article", "section")
    table = [(i, f"http://host.example/{i}", page.format(i), "x") for i in range(6)]
    table += [(10, None, None, "x"), (11, "no address", "", "x"), (12, "http://one.example", "<p>Just text", "x"), (13, "http://h.example", "<p>cut <b", "x")]
    got = dict(rows(pages.main_texts(spark.createDataFrame(table, "page_id long, url string, html string, text string")), "page_id", "text"))
    assert got == {i: f"Title {i}\n\nFirst bold line & more\n\nSecond" for i in range(6)} | {10: "", 11: "", 12: "Just text", 13: "cut"}


def test_names_of_holders_do_not_empty_a_page():
    long = "A long text about the town. " * 5
    page = f"<div class='no-sidebar'><section id='social-history'><p>{long}</section><div class='site-footer'>Imprint</div></div>"
    assert pages.main_text(page) == long.strip()
    assert pages.main_text(f"<div class='widget'><p>{long}</div><div class='share'>Send</div>") == long.strip()


def test_copies_of_a_page_are_no_template(spark, rows):
    table = [(i, f"http://host.example/{i}", "<body><div><p>The same article</div></body>") for i in range(6)]
    got = rows(pages.main_texts(spark.createDataFrame(table, "page_id long, url string, html string")), "text")
    assert got == [("The same article",)] * 6


def test_teasers_do_not_replace_the_main_text():
    long = ("A long text about the town. " * 5).strip()
    assert pages.main_text(f"<div><p>{long}</div><article>More news</article>") == f"{long}\n\nMore news"


def test_template_removes_what_no_name_tells(spark, rows):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me", "no", "ra", "su") for b in ("len", "mar", "tis", "von", "zek")]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    articles = [[prose(rng.randrange(2, 6)), *(prose(rng.randrange(5, 40)) for _ in range(rng.randrange(1, 4)))] for _ in range(12)]
    table = [(i, f"http://host.example/{i}", f"<body><div><p>Home<p>News<p>{i} new letters</div><div><h1>{'<p>'.join(article)}</div>"
              f"<div>Seen by {i * 37} readers since May</div></body>") for i, article in enumerate(articles)]
    expected = [(i, "\n\n".join(article)) for i, article in enumerate(articles)]
    frame = spark.createDataFrame(table, "page_id long, url string, html string")
    assert dict(rows(pages.main_texts(frame), "page_id", "text")) == dict(expected)
    alone = [(i, pages.main_text(html)) for i, _, html in table]
    assert all("Home" in text and "readers" in text for _, text in alone)
    assert rows(pages.main_texts(frame.limit(0)), "text") == []
