"""The document operators on small invented tables, with null, empty, repeated and very long texts."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from timepay.llm import decontamination, language, lm_scoring, mixing, pseudonyms, quality, secret_scan, token_files, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
draw = random.Random(5)
LEXICON = {lang: ["".join(draw.choice(letters) for _ in range(draw.randint(2, 6))) for _ in range(60)]
           for lang, letters in (("aa", "abcdefg"), ("zz", "rstuvwxyé"))}


def sentence(lang, size):
    return " ".join(draw.choice(LEXICON[lang]) for _ in range(size))


LINE = sentence("aa", 12)
TEXTS = [None, "", " \n\t", "a", "a  b\n\n c", "###$ %% x", "\n".join([LINE, sentence("aa", 30), LINE, LINE]), "ab " * 40, sentence("aa", 40_000),
         *(sentence(lang, 30 + 7 * i) for i in range(20) for lang in LEXICON)]
ROWS = [(i, text, f"s{i % 3}" if i % 7 else None, "aa" if i % 2 else "zz") for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string, lang string").selectExpr("*", "'x' AS key", "1L AS size", "2 AS target")


def test_statistics_equal_a_plain_count(spark, docs):
    def plain(text):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count, inside = Counter(windows), set()
        for i, window in enumerate(windows):
            if count[window] > 1:
                inside.update(range(i, i + 8))
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))

    labels = spark.createDataFrame([(i, int(i > 8)) for i in range(20)], "doc_id long, quality int")
    trees = quality.train(docs, labels)
    found = {r.doc_id: r for r in quality.judge_documents(docs, trees).collect()}
    for doc_id, text, *_ in ROWS:
        assert tuple(found[doc_id][name] for name in quality.COUNTS) == plain(text)
        assert found[doc_id].base_failed == (plain(text)[0] < 20 or 100 * plain(text)[4] > 30 * plain(text)[0])
    kept = quality.keep_good(docs, trees)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}
    assert quality.judge_documents(docs.limit(0), quality.train(docs.limit(0), labels)).count() == 0


def test_mix_meets_targets(docs):
    rows = mixing.mixed_words(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t, *_ in ROWS}
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed_words(docs.repartition(5)).collect()))
    used = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert used == Counter({r.doc_id: r.uses for r in rows if r.uses})
    assert mixing.mix(docs.limit(0)).count() == 0


def reshared(sizes):
    """Each source's target, by sharing all words by weight and sharing the excess again until none is above its limit."""
    weights = {source: [5, 2, 1][i % 3] for i, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    targets, left, still_open = {}, sum(sizes.values()), set(sizes)
    while still_open:
        level = left / sum(weights[s] for s in still_open)
        full = {s for s in still_open if level * weights[s] > 3 * sizes[s]}
        targets |= {s: 3 * sizes[s] for s in full} or {s: level * weights[s] for s in still_open}
        left -= sum(3 * sizes[s] for s in full)
        still_open = still_open - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100, "d": 100}, {"a": 50, "b": 20, "c": 10}, {"a": 10, "b": 4, "c": 2, "d": 900}, {"a": 0, "b": 7, None: 3},
    {"a": 5}, {"a": 1, "b": 1, "c": 1000, "d": 1, "e": 1}, {chr(97 + i): 3 ** (i % 5) for i in range(12)}])
def test_targets_equal_step_by_step_resharing(spark, sizes):
    found = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(reshared(sizes)) and all(r.target >= 0 for r in found)


def test_mix_of_equal_sources_keeps_words(spark):
    docs = spark.createDataFrame([(i, sentence("aa", 10), f"s{i % 4}") for i in range(40)], "doc_id long, text string, source string")
    assert sum(r.taken for r in mixing.mixed_words(docs).collect()) == pytest.approx(400, abs=40)
    assert mixing.mix(docs).count() == pytest.approx(40, abs=4)


def test_token_file_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer

    definition = open(token_files.default_tokenizer(), encoding="utf-8").read()
    plain, start = Tokenizer.from_str(definition), 0
    token_files.write_token_file(docs.repartition(4), f"{scratch}/tokens", definition)
    ids = {r.doc_id: r for r in token_files.read_documents(spark, f"{scratch}/tokens").collect()}
    sums = {r.doc_id: r for r in token_files.token_checksums(spark, f"{scratch}/tokens").collect()}
    for doc_id, text, *_ in ROWS:
        want = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (ids[doc_id].start, ids[doc_id].ids) == (start, want)
        data = b"".join(i.to_bytes(4, "little") for i in want)
        assert tuple(sums[doc_id]) == (doc_id, start, len(want), zlib.crc32(data))
        start += len(want)


def test_test_items_are_found(spark):
    items = [(i, sentence("aa", size)) for i, size in enumerate([15, 40, 90, 200])] + [(9, None)]
    rows = [(i, f"{sentence('zz', 50)} {text.upper()} {sentence('zz', 70)}") for i, text in items if text]
    rows += [(10, None), (11, ""), (12, sentence("zz", 500)), (13, items[1][1][:60]), (14, sentence("zz", 300) + " " + items[0][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    halves = decontamination.halved(spark.createDataFrame(items, "item_id long, text string"))
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, halves).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (3, 3), (14, 0)}
    assert {r.doc_id for r in decontamination.without_test_items(docs, halves).collect()} == {10, 11, 12, 13}
    assert decontamination.contaminated(docs, halves.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    items = spark.createDataFrame([(i, sentence("aa", 8 + i % 7), sentence("zz", 4 + i % 5)) for i in range(40)], "item_id int, question string, answer string")
    given = items.collect()
    texts = [(i, f"{sentence('aa', 20)} {r.question} {r.answer} {sentence('zz', 9)}") for i, r in enumerate(given[:25])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    one = sorted(decontamination.contaminated(docs, items).collect())
    monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", 10)
    several = sorted(decontamination.contaminated(docs, items).collect())
    assert [r[:2] for r in one] == [r[:2] for r in several] and {(i, i) for i in range(25)} <= {r[:2] for r in one}
    assert [r.score for r in one] == pytest.approx([r.score for r in several])


def test_languages_of_unseen_texts(docs):
    rows = ROWS[9:]
    labelled = docs.where("doc_id >= 9").withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "aa").otherwise("zz"))
    found = {r.doc_id: r for r in language.predict(docs, language.train(labelled.where("doc_id < 35"))).collect()}
    right = [found[i].lang_pred == ("aa" if i % 2 else "zz") for i, *_ in rows if i >= 35]
    assert sum(right) >= 0.9 * len(right)
    assert [found[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.predict(docs, {}).collect()} == {"und"}


def test_numbers_are_no_letters(spark):
    texts = spark.createDataFrame([(1, "½ ²"), (2, "①"), (3, "é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict(texts, {"fr": b"un deux"}).collect()}
    assert found == {1: "und", 2: "und", 3: "fr"}


def test_rare_languages_have_a_dictionary(spark):
    rows = [(i, sentence("aa", 20), "aa") for i in range(300)] + [(1000 + i, f"rare{chr(97 + i)} words", f"r{i}") for i in range(5)]
    found = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 30)
    assert set(found) == {"aa", "r0", "r1", "r2", "r3", "r4"}


def test_scores_favour_texts_like_the_target(docs):
    found = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs, docs.where("doc_id >= 9 and doc_id % 2 = 1")).collect()}
    assert all(found[i].difference is None for i in range(3))
    assert max(found[i].difference for i in range(9, 49, 2)) < min(found[i].difference for i in range(10, 49, 2))
    assert lm_scoring.cross_entropy_difference(docs.limit(0), docs).count() == 0


def test_rare_words_count_and_repeated_rows_stay(spark):
    common = [f"w{i}" for i in range(1500)]
    rows = [(i, " ".join(common)) for i in range(12)]
    rows += [(i, f"{common[i]} {'good' if i % 2 else 'bad'} {common[i + 40]}") for i in range(20, 40)] + [(39, rows[0][1]), (None, "bad"), (None, "good")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = lm_scoring.cross_entropy_difference(docs, docs.where("doc_id between 20 and 38 and doc_id % 2 = 1")).collect()
    assert Counter(r.doc_id for r in found) == Counter(i for i, _ in rows)
    bad, good = ([r.difference for r in found if r.n_words == 3 and r.doc_id % 2 == odd] for odd in (0, 1))
    assert max(good) < min(bad)
    good, bad = sorted(r.difference for r in found if r.doc_id is None)
    assert good < bad - 0.5


def test_lookup_in_memory_and_join_give_equal_scores(docs, monkeypatch):
    chosen = docs.where("doc_id % 2 = 1")
    want = {r.doc_id: tuple(r) for r in lm_scoring.cross_entropy_difference(docs, chosen).collect()}
    monkeypatch.setattr(lm_scoring, "FREQUENT", 20)
    for r in lm_scoring.cross_entropy_difference(docs, chosen).collect():
        assert tuple(r) == pytest.approx(want[r.doc_id])


@pytest.mark.parametrize("frequent", [4_000_000, 20, 0])
def test_words_and_pairs_equal_a_plain_count(docs, monkeypatch, frequent):
    monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
    words, pairs = lm_scoring.frequencies(docs, docs.where("doc_id % 2 = 1"))
    singles, doubles = Counter(), Counter()
    for doc_id, text, *_ in ROWS:
        if found := WORD.findall(text or ""):
            for side in {"background", "target"} if doc_id % 2 else {"background"}:
                singles.update((side, w) for w in [*found, None])
                doubles.update((side, *pair) for pair in zip(found, [*found[1:], None]))
    of = lambda counts: sorted((n, counts["target", *key]) for (side, *key), n in counts.items() if side == "background" and n >= lm_scoring.LEAST)
    assert sorted((r.background, r.target) for r in words.where("word is not null").collect()) == of(singles)
    assert sorted((r.background, r.target) for r in pairs.collect()) == of(doubles)
    total = words.where("word is null").first()
    assert [total.background, total.target] == [sum(n for (s, *_), n in singles.items() if s == side) for side in ("background", "target")]


def test_pairs_take_few_bytes_on_their_way(spark, docs):
    texts = docs.where("doc_id = 8").select("text", F.lit(False).alias("target"))
    tables = spark.sparkContext.broadcast(lm_scoring.word_tables(lm_scoring.word_counts(texts)))
    blocks = lm_scoring.pair_blocks(texts, tables, 4).collect()
    words = WORD.findall(TEXTS[8])
    assert sum(len(zlib.compress(r.pairs, 1)) for r in blocks) < 6 * len(set(zip(words, words[1:])))


def test_url_rules_and_regression(spark):
    pages = spark.createDataFrame([(1, "https://A.example.com/en/x?q=/es/"), (2, "http://www.example.com/en/"), (3, "http://b.net/es/1"), (4, "x.com/"),
                                   (5, None), (6, "http://bad.org/spam/9#top"), (7, "http://fine.org/news/9"), (8, "http://c.com?x")], "page_id int, url string")
    labelled = spark.createDataFrame([(f"http://bad{i}.org/spam/{i}", "block") for i in range(20)] + [(f"http://fine{i}.org/news/{i}", "allow") for i in range(20)], "url string, verdict string")
    rows = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(pages, labelled).collect()}
    assert rows[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert rows[2][2:] == ("www.example.com/en/", "allow") and rows[3][2:] == ("net/es/", "block")
    assert rows[4][:3] == rows[5][:3] == ("", "", None) and rows[8][:3] == ("c.com", "", None)
    assert (rows[6][3], rows[7][3]) == ("block", "allow")
    assert {r.verdict for r in urls.judge_urls(pages.where("page_id > 4"), labelled.limit(0)).collect()} == {"allow"}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    texts = ["4996968135420665 or 4996-9681-3542-0665", "4996968135420666", "+1 (263) 555-5300", "on 2024-02-29", "1.2.3.4", "a.b@mail.example.com", None, "", "v 1.2.3.4.5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = [tuple(r)[1:] for r in pseudonyms.pseudonymised(docs, "key1").orderBy("doc_id").collect()]
    one, two = rows[0][0].split(" or ")
    assert one == two.replace("-", "") != texts[0][:16] and rows[0][1] == 2
    digits = [int(c) for c in one[::-1]]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[2][0]) and re.fullmatch(r"on \d{4}-\d\d-\d\d", rows[3][0])
    assert re.fullmatch(r"[a-p]{16}@mail\.example\.com", rows[5][0])
    assert [rows[i] for i in (1, 6, 7, 8)] == [(texts[i], 0) for i in (1, 6, 7, 8)]
    days = spark.range(146_097).selectExpr("id AS doc_id", "cast(date_add(date'1800-01-01', cast(id AS int)) AS string) AS text")
    assert pseudonyms.pseudonymised(days, "key1").select("text").distinct().count() == 146_097


def test_pseudonyms_of_cards_in_runs_and_usual_forms(spark):
    # Made-up personal data.
    texts = ["4111 1111 1111 1111 12/27", "4111111111111111 123", "77 4111-1111-1111-1111 2024-01-05", "+33 6 12 34 56 78", "+49 30 1234567",
             "(555) 123-4567", "06 12 34 56 78", "31.12.2024", "31/12/2024", "12/31/2024", "1.2.2024", "99.99.2024"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = [tuple(r)[1:] for r in pseudonyms.pseudonymised(docs, "key1").orderBy("doc_id").collect()]
    assert [n for _, n in rows] == [1, 1, 2, *[1] * 8, 0]
    new = [text for text, _ in rows]
    assert new[0].endswith(" 12/27") and new[1].endswith(" 123") and new[0][:19].replace(" ", "") == new[1][:16] != "4111111111111111"
    assert all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) for a, b in zip(new[:10], texts)) and new[11] == texts[11]


def test_ordinary_numbers_stay(spark):
    # Made-up amounts, versions and orders, and phone numbers of the same form.
    same = ["700 000 000 euros", "version 10.2.3.4", "v10.2.3.4", "order 0123 456789", "0123456789 items", "1 700 000 000", "3.5.2.1.9", "0612345678", "call 12 000 000"]
    phones = ["Tel.: 0123 456789", "teléfono 612 345 678", "my phone is 0612345678", "at 10.2.3.4"]
    docs = spark.createDataFrame(list(enumerate(same + phones)), "doc_id int, text string")
    rows = [(r.text, r.n_replaced) for r in pseudonyms.pseudonymised(docs, "key1").orderBy("doc_id").collect()]
    assert rows[: len(same)] == [(text, 0) for text in same]
    assert all(count == 1 and text != old for (text, count), old in zip(rows[len(same) :], phones))


def test_forest_tells_secrets_from_long_words(spark):
    # Made-up credentials among long harmless words.
    secret = lambda: "".join(draw.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f"{sentence('aa', 9)} token {secret()} end" if i % 2 else f"{sentence('aa', 9)} {''.join(LEXICON['aa'][:9])} end", None) for i in range(120)]
    docs = spark.createDataFrame(rows + [(500, None, None), (501, "", None)], "doc_id long, text string, source string")
    found = secret_scan.candidates(docs)
    assert all(rows[r.doc_id][1][r.start :].startswith(r.candidate) for r in found.collect())
    labelled = found.where("doc_id < 60").selectExpr("doc_id", "start", "doc_id % 2 = 1 AS secret")
    assert {r.doc_id for r in secret_scan.find_secrets(docs, labelled).collect()} == set(range(1, 120, 2))
    assert secret_scan.find_secrets(docs, labelled.limit(0)).count() == 120


def test_short_secrets_with_punctuation(spark):
    # Made-up passwords and harmless settings.
    password = lambda: "".join(draw.choice("AbC3!9$xQ7") for _ in range(draw.randint(8, 12)))
    rows = [(i, f"run password={password()} now" if i % 2 else f"run colour={draw.choice(LEXICON['aa'])} now", None) for i in range(120)]
    rows += [(200, "password=S3cret!2024", None), (201, """key: "a b's" 'x;y' pin: 12#4""", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = secret_scan.candidates(docs)
    assert {(r.start, r.candidate) for r in found.where("doc_id >= 200").collect()} == {(9, "S3cret!2024"), (6, "a b's"), (14, "x;y"), (24, "12#4")}
    labelled = found.where("doc_id < 60").selectExpr("doc_id", "start", "doc_id % 2 = 1 AS secret")
    assert {r.doc_id for r in secret_scan.find_secrets(docs.where("doc_id < 201"), labelled).collect()} == {*range(1, 120, 2), 200}


def test_many_candidates_in_one_text(spark):
    # Made-up settings, far more in one text than a person would write.
    text = " ".join(f'k="v{i}!"' for i in range(20_000))
    docs = spark.createDataFrame([(1, text, None), (1, text, None), (2, "a\x01b", None)], "doc_id long, text string, source string")
    found = secret_scan.candidates(docs).select("start", "candidate").distinct().collect()
    assert len(found) == 20_000 and all(text[r.start :].startswith(r.candidate + '"') for r in found)
    assert secret_scan.candidates(docs.limit(0)).count() == 0
