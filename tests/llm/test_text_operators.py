"""Text operators against brute force and planted cases, on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from carestar.llm import decontamination, language_model, lines, near_duplicates, packing, quality, toxicity, url_rules, web_text
from carestar.llm.text import ALNUM, SPACED, lowered, shingle_set, word_bounds

WORDS = [f"w{k}" for k in range(400)]
DOCS = "doc_id long, text string, source string, n_chars long"


def words(count: int, seed: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=count)


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 7}", len(t or "")) for i, t in texts], DOCS)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_words_split_at_ascii_separators_only():
    data = lowered("A-B\u00a0c\tÄd 9")
    cut = lambda inside: [data.tobytes()[a:b].decode() for a, b in zip(*word_bounds(data, inside))]
    assert cut(SPACED) == ["a-b\u00a0c", "Äd", "9"]
    assert cut(ALNUM) == ["a", "b\u00a0c", "Äd", "9"]


def components_by_brute_force(texts, percent):
    sets = {i: set(shingle_set(t, 5).tolist()) for i, t in texts}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and label[a] < label[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    return label


def test_near_duplicates_match_brute_force(spark):
    base = words(120, 1)
    texts = [(0, " ".join(base)), (1, "  ".join(base)), (2, ""), (3, None), (4, "one two"), (5, "One  two"), (6, " \n")]
    for k in range(7, 60):  # variants of one text with more and more words replaced
        variant = list(base)
        for at in random.Random(k).sample(range(120), k % 6):
            variant[at] = f"x{k}-{at}"
        texts.append((k, " ".join(variant)))
    texts += [(k, " ".join(words(50, k))) for k in range(60, 80)]
    got = near_duplicates.near_duplicate_components(table(spark, texts + [(60, texts[60][1])])).collect()
    want = components_by_brute_force(texts, 85)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(got) == len(texts) + 1 and all(r.kept == (r.doc_id == want[r.doc_id]) for r in got)
    assert {r.doc_id: r.n_shingles for r in got}[4] == 1 and want[5] == 4


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicate_components(table(spark, [])).count() == 0


def test_band_edit_distance_matches_the_table():
    draw = random.Random(3)
    for _ in range(3000):
        a = "".join(draw.choices("ab", k=draw.randrange(9)))
        b = "".join(draw.choices("abc", k=draw.randrange(9)))
        for edits in range(4):
            assert lines.within(a, b, edits) == (edit_distance(a, b) <= edits)


def test_repeated_lines_are_cut_once(spark):
    notice = "All rights to this made-up notice are reserved, 2021"
    own = {k: " ".join(words(30, k)) for k in range(6)}
    texts = [(0, f"{own[0]}\n{notice}\nshort"), (1, f"{notice.replace('2021', '2022')}\n{own[1]}\nshort"),
             (2, f"{own[2]}\n{notice}"), (3, own[0]), (4, None), (5, "")]
    got = {r.doc_id: r for r in lines.without_repeated_lines(table(spark, texts)).collect()}
    assert got[0].text == texts[0][1]
    assert got[1].text == f"{own[1]}\nshort" and got[1].n_cut == 1
    assert got[2].text == own[2]
    assert got[3].is_copy and got[3].text == "" and got[3].n_cut == 1
    assert got[4].text is None and got[5].text == ""
    assert got[0].source == "s0"


def test_lines_repeated_within_a_copy_are_cut_too(spark):
    a, b, c = (" ".join(words(30, k)) for k in range(3))
    got = {r.doc_id: r for r in lines.without_repeated_lines(table(spark, [(0, f"{a}\n{b}"), (1, f"{b}\n{c}\n{a}\n{c}")])).collect()}
    assert not got[0].is_copy and got[0].text == f"{a}\n{b}"
    assert got[1].is_copy and got[1].text == c and got[1].n_cut == 3


def test_repeated_lines_match_brute_force(spark):
    draw, texts, seen = random.Random(5), [], []
    for k in range(60):
        line = list("the quick brown fox jumps over the lazy dog again")
        for _ in range(k % 5):
            line[draw.randrange(len(line))] = draw.choice("xyz")
        texts.append((k, "".join(line) + "\n" + " ".join(words(40, k))))
    got = {r.doc_id: r.n_cut for r in lines.without_repeated_lines(table(spark, texts)).collect()}
    for k, text in texts:
        line = text.split("\n")[0]
        assert got[k] == any(edit_distance(line, old) <= lines.EDITS for old in seen), k
        seen.append(line)


@pytest.mark.parametrize("group_bytes", [16_000_000, 100])
def test_passages_match_brute_force(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(decontamination, "GROUP_BYTES", group_bytes)
    items = [(1, " ".join(words(14, 1))), (2, "Only three words"), (3, None), (4, ""), (None, "w1 w2")]
    texts = [(0, "x " + " ".join(words(14, 1)[2:13]).upper() + " y"), (1, "only, three words; only three"), (2, None),
             (3, " ".join(words(14, 1)[:9])), (4, "")]
    got = {r.doc_id: r for r in decontamination.find_passages(
        table(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert [got[k].hit_items for k in range(5)] == [["1"], ["2"], [], [], []]
    assert got[0].hit_bounds == [1, 12] and got[1].hit_bounds == [0, 3] and got[2].n_words == 0


def test_packing_keeps_every_letter_and_every_rule(spark):
    texts = [(k, " ".join(words(3 + 17 * k % 200, k % 50))) for k in range(150)] + [(200, None), (201, "")]
    rows = packing.pack(table(spark, texts), capacity=500).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        whole[r.doc_id] = whole.get(r.doc_id, "") + r.text
    assert whole == {k: t for k, t in texts if t}
    for number in {r.sequence_id for r in rows}:
        held = [r for r in rows if r.sequence_id == number]
        assert sum(r.length for r in held) <= 500
        assert len({r.source for r in held}) == len(held) == len({r.text for r in held})


def test_near_copies_are_packed_apart(spark, tmp_path):
    base = words(200, 1)
    texts = [(1, " ".join(base)), (2, " ".join([*base[:100], "other", *base[101:]])), (3, " ".join(words(200, 2))), (None, "one two")]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    placed = {r.doc_id: r.sequence_id for r in packing.packing_job(spark, str(tmp_path)).collect()}
    assert len(placed) == 4 and placed[1] != placed[2] and len(set(placed.values())) == 2


def test_best_fit_takes_the_tightest_sequence_without_conflict():
    # 6 and 7 open two sequences; 3 fits tightest beside 7 but shares its source, so it joins 6.
    assert packing.best_fit([6, 7, 3], ["a", "b", "b"], [None] * 3, 10) == [1, 0, 1]


def test_best_fit_equals_trying_every_sequence():
    draw = random.Random(4)
    lengths = sorted((draw.randint(1, 60) for _ in range(300)), reverse=True)
    sources, copies = ([draw.choice([None, *range(40)]) for _ in lengths] for _ in range(2))
    placed, held = packing.best_fit(lengths, sources, copies, 100), []
    for k, number in enumerate(placed):
        fits = [100 - sum(lengths[j] for j in h) - lengths[k] for h in held
                if sum(lengths[j] for j in h) + lengths[k] <= 100
                and not any(v[k] is not None and v[k] == v[j] for j in h for v in (sources, copies))]
        if number == len(held):
            assert not fits
            held.append([k])
        else:
            assert 100 - sum(lengths[j] for j in held[number]) - lengths[k] == min(fits)
            held[number].append(k)


def test_packing_without_texts_places_pieces_alike(spark):
    docs = table(spark, [(1, "a\n\U0001F600\r\u2028b" * 70_000), (2, "short"), (2, "other"), (None, "x" * 16), (3, "")])
    with_texts, lengths = packing.pack(docs, capacity=64), packing.pack(docs, capacity=64, texts=False)
    assert sorted(map(str, with_texts.drop("text").collect())) == sorted(map(str, lengths.collect()))
    rows = sorted(with_texts.where("doc_id = 1").collect(), key=lambda r: r.start)
    assert "".join(r.text for r in rows) == "a\n\U0001F600\r\u2028b" * 70_000 and all(r.length == len(r.text) for r in rows)


def labelled(spark, bad: str):
    good = [" ".join(words(40, k)) for k in range(300)]
    texts = [(k, t if k % 3 else f"{t} {bad} {t[:40]}") for k, t in enumerate(good)] + [(900, None), (901, "")]
    labels = [(k, int(k % 3 != 0), int(k % 3 == 0)) for k in range(0, 300, 1)] + [(900, None, None)]
    return table(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_is_learnt_from_the_other_documents(spark):
    docs, labels = labelled(spark, "%%% ### $$$")
    rows = quality.quality_scores(docs, labels).withColumn("held", quality.held_out()).collect()
    held = [r for r in rows if r.held and r.doc_id < 900]
    assert len(held) > 50 and np.mean([(r.quality_score >= 0.5) == (r.doc_id % 3 != 0) for r in held]) > 0.95
    assert all(0 <= r.quality_score <= 1 for r in rows) and len(rows) == 302


def test_quality_without_labels(spark):
    docs, labels = labelled(spark, "%%%")
    assert {r.quality_score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_toxicity_orders_texts(spark):
    docs, labels = labelled(spark, "nastyword vileword")  # stand-ins for insults
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert np.mean([(rows[k].toxicity >= 0.5) == (k % 3 == 0) for k in range(300)]) > 0.97
    assert rows[900].toxicity < 0.5 and rows[0].severity > rows[1].severity


def test_main_text_leaves_the_frame_out():
    html = ("<html><head><title>t</title><script>var a='<p>';</script></head><body><div class='cookie-notice'>We use cookies"
            "</div><nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>A long  paragraph\nof text about things that "
            "matter.<p>Short.<p>One more paragraph with enough text in it.</article><aside>More</aside><div id='comments'><p>"
            "I think that this article is a really very good one indeed.</p></div><footer>&copy;</footer></body></html>")
    assert web_text.main_text(html) == ("A & B\n\nA long paragraph of text about things that matter.\n\nShort.\n\n"
                                        "One more paragraph with enough text in it.")
    assert web_text.main_text(None) == web_text.main_text("<p> </p>") == ""


def test_main_text_keeps_what_stands_beside_the_largest_section():
    most, last = [f"Paragraph {k} has a good deal to say about things that matter." for k in range(9)], "The last one has its say here, too."
    body = "".join(f"<p>{p}</p>" for p in most)
    for tag in ("article", "main"):
        html = (f"<body><div><a href=x>Home</a></div><{tag}><h1>Title</h1><div>{body}</div><div><p>{last}</p></div></{tag}>"
                "<div><a href=y>Imprint</a></div></body>")
        assert web_text.main_text(html) == "\n\n".join(["Title", *most, last])


# Made-up sentences for pages whose markup is careless or broken.
SAYS = ["The first paragraph says a good deal about things that matter.", "The second one has as much to say about other things."]


@pytest.mark.parametrize("html, text", [
    ("<p>{0}</p><![foo[ x ]]><p>{1}</p>", SAYS),
    ("<p>{0}</p><![ x ]><p>{1}</p><![", [*SAYS, "<!["]),
    ("<div><p class='ad'>Buy now<p>{0}<p>{1}</div>", SAYS),
    ("<ul><li class=ad>Buy now<li>{0}<li>{1}</ul>", SAYS),
    ("<html><title>Tab</title><body><p>{0}<p>{1}", SAYS),
    ("<article><p>{0}</p></article><article><p>{1}</p></article><div>Imprint</div>", SAYS),
    ("<header>Site</header><article><header><h1>Title</h1></header><p>{0}</p><p>{1}</p></article>", ["Title", *SAYS]),
    ("<main><div class='entry-header'><h1>Title</h1></div><p>{0}</p><p>{1}</p></main>", ["Title", *SAYS]),
    ("<table><tr><td class=menu>Home<td>{0}<tr><td>{1}</table>", SAYS),
])
def test_main_text_of_careless_pages(html, text):
    assert web_text.main_text(html.format(*SAYS)) == "\n\n".join(text)


def test_main_text_in_linear_time():
    for part in ("<div>word ", "<div><p>word ", "<li><b>word "):
        assert web_text.main_text(part * 50_000 + "</i>" * 50_000).count("word") == 50_000


def test_url_rules(spark):
    urls = ["https://a.example.org/es/1?q", "http://example.org/en/15", "http://EXAMPLE.org/en/2", "x://shop.com/de/", "x://com/fr/1#t",
            "http://notexample.net/de/", None, "no url", "http://org"] + [f"http://bad-{k % 2}.example.net/p/{k}" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labels = spark.createDataFrame([(k, int(k % 2), 0) for k in range(9, 40)], "doc_id long, quality int, toxic int")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels).collect()}
    assert [got[k].rule for k in range(9)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", "com/fr/", None, None, None, None]
    assert [got[k].verdict for k in range(5)] == ["block", "block", "allow", "block", "allow"]
    assert (got[6].host, got[6].path, got[6].verdict) == ("", "", "allow") and got[8].host == "org"
    # Pages with even ids are bad; they are those of one host, which is blocked where it has no label too.
    assert {got[k].verdict for k in range(40, 49, 2)} == {"block"} and {got[k].verdict for k in range(41, 49, 2)} == {"allow"}


def test_url_rules_from_equal_tokens_and_from_combinations(spark):
    # Made-up hosts: "zzz" stands only on one labelled host; "red" and "fox" are bad only together.
    urls = [f"http://zzz-one.example.net/{k}" for k in range(10)] + ["http://zzz.example.com/", "http://one.example.com/"]
    urls += [f"http://h.example.net/{part}" for part in ["red/fox"] * 10 + ["red"] * 30 + ["fox"] * 30 + ["other"] * 2]
    bad = [k < 10 or 12 <= k < 22 or k >= 82 for k in range(84)]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(99, "http://new.example.com/fox/red")], "page_id long, url string")
    labels = spark.createDataFrame([(k, int(not bad[k]), 0) for k in range(84) if k not in (10, 11)], "doc_id long, quality int, toxic int")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labels).collect()}
    assert [got[k] for k in (0, 10, 11, 12, 99)] == ["block"] * 5
    assert [got[k] for k in (22, 52)] == ["allow"] * 2


def test_losses_tell_the_target_apart(spark):
    texts = [(k, (" ".join(words(40, k)) if k % 2 else "zebra quagga okapi " * 10)) for k in range(60)] + [(90, None), (91, "")]
    docs = table(spark, texts).withColumn("in_target", F.col("doc_id") % 4 == 0)
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    assert max(rows[k].loss_difference for k in range(0, 60, 2)) < min(rows[k].loss_difference for k in range(1, 60, 2))
    assert rows[90].loss_difference is None and rows[91].target_loss is None


def plain_losses(texts, chosen):
    """target_loss and background_loss of each text, from counts of all the others taken one by one."""
    losses = []
    for k, text in enumerate(texts):
        kinds = len({w for t in texts for w in t.split()})
        found = []
        size = [sum(len(t.split()) for t, c in zip(texts, counted) if c) for counted in (chosen, [True] * len(texts))]
        for counted, scale in ((chosen, 1), ([True] * len(texts), size[0] / size[1])):
            others = [t.split() for j, t in enumerate(texts) if counted[j] and j != k]
            alone = Counter(w for t in others for w in t)
            pairs = Counter(p for t in others for p in zip(t, t[1:]))
            total, before = 0.0, None
            for word in text.split():
                chance = (scale * alone[word] + 0.1) / (scale * alone.total() + 0.1 * kinds)
                if before is not None:
                    chance = (scale * pairs[before, word] + 5 * chance) / (scale * alone[before] + 5)
                total, before = total - np.log2(chance), word
            found.append(total / len(text.split()))
        losses.append(found)
    return losses


@pytest.mark.parametrize("letters", [60, 100_000])
def test_losses_equal_a_plain_count(spark, monkeypatch, letters):
    monkeypatch.setattr(language_model, "BLOCK_LETTERS", letters)
    draw = np.random.default_rng(5)
    texts = [" ".join(draw.choice(["a", "b", "c", "d", "e\u00e9"], draw.integers(1, 30))) for _ in range(30)]
    texts += [texts[0], texts[0], "once"]
    docs = table(spark, list(enumerate(texts))).withColumn("in_target", F.col("doc_id") % 3 == 0).withColumn("block", F.lit("x"))
    rows = sorted(language_model.score_documents(docs, prior=5).collect())
    assert [r.text for r in rows] == texts and {r.block for r in rows} == {"x"}
    assert np.allclose([[r.target_loss, r.background_loss] for r in rows], plain_losses(texts, [k % 3 == 0 for k in range(len(texts))]))


def test_counted_documents_are_not_favoured(spark):
    # All texts are of one kind; half of them are the target.
    docs = table(spark, [(k, " ".join(words(60, k))) for k in range(200)]).withColumn("in_target", F.col("doc_id") % 2 == 0)
    means = {r.in_target: r.mean for r in language_model.score_documents(docs).groupBy("in_target")
             .agg(F.avg("loss_difference").alias("mean")).collect()}
    assert abs(means[True] - means[False]) < 0.05


def test_no_documents_have_no_losses(spark):
    assert language_model.score_documents(table(spark, []).withColumn("in_target", F.lit(None).cast("boolean"))).count() == 0


def test_losses_tell_the_order_of_words(spark, monkeypatch):
    # All words begin and end alike, so both orders have the same runs of three letters.
    monkeypatch.setattr(language_model, "BLOCK_LETTERS", 500)
    ring = ["tat", "tet", "tit", "tot", "tut", "tyt"] * 6
    texts = [(k, " ".join((ring if k % 2 else ring[::-1])[k % 6:k % 6 + 25])) for k in range(40)]
    docs = table(spark, texts).withColumn("in_target", F.col("doc_id").isin(1, 3, 5))
    rows = {r.doc_id: r for r in language_model.score_documents(docs, prior=2).collect()}
    assert len(rows) == 40
    assert max(rows[k].loss_difference for k in range(1, 40, 2)) < min(rows[k].loss_difference for k in range(0, 40, 2)) - 1


def test_sets_of_a_pair_are_intersected_once(spark):
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a long, b long")
    sets = spark.createDataFrame([(1, [1, 2, 3, 4]), (2, [1, 2, 3, 5]), (3, [1, 2, 6, 7])], "id long, set array<long>")
    found = near_duplicates._confirmed(pairs, sets, 60)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_intersect") == 1
