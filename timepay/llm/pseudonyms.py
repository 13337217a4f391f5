"""Pseudonyms for personal numbers and dates, in the same format and the same for equal values.

Card numbers (with a right check digit), phone numbers, IPv4 addresses and dates are validated, and their
digits are permuted by a Feistel network under a key.  A card number becomes another valid one, a date another
date of the same 400 years, and spaces, dashes and brackets stay where they are.  The network is a permutation, so
different values of one format never meet.  The name in an e-mail address is no number; it becomes a keyed hash in letters.

A card number is found in any run of digits, spaces and dashes, also with an expiry date or another number beside it.
It may have 13 to 19 digits and begins and ends where a group of digits does; of several at one place the longest counts.
Phone numbers are read in international form and as usual in English, French, German and Spanish texts; forms that amounts and
order numbers also have count only after a word such as "phone".  Four numbers after "version" are no address.  Dates are read as
yyyy-mm-dd, or day, month and year (or month, day and year, where only that is a date) with dots, slashes or dashes.

Numbers that fail validation stay as they are.  Null texts stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Noncharacters that enclose the card numbers while a text is worked on.
OPEN, CLOSE = "\ufdd0", "\ufdd1"
#: Java patterns: a run that may hold card numbers, and the form of one.
DIGIT_RUN = r"(?<!\d)\d[\d -]{12,}+"
CARD = r"\d(?:[ -]?\d){12,18}"
YEAR = r"(?:1[89]|2[01])\d\d"
#: Words that tell a phone number from an amount or an order number, in the languages of the national forms.
PHONE_WORDS = "tel|tél|phone|telefon|teléfono|téléphone|mobile|mobil|móvil|portable|handy|fax|call|cell|appel|llam|anruf"
VERSION_WORDS = "version|versión|release|build|v"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"


def _after_phone_word(form: str) -> str:
    """A Java pattern for a form that is a phone number only shortly after a word that says so."""
    return rf"(?<![\d.-]){form}(?![\d-]|\.\d)(?<=(?i:{PHONE_WORDS})[^\d\n]{{0,16}}{form})"


#: Java patterns of the values; each match is judged again by ``_pseudonym``.
PATTERNS = [
    rf"{OPEN}{CARD}{CLOSE}",
    r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    r"\+\d{1,3}[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{4}(?!\d)",
    r"\+33[ .-]?(?:\(0\) ?)?[1-9](?:[ .-]?\d\d){4}(?!\d)",
    r"\+\d(?:\)?[ .-]?\(?\d){7,14}(?!\d)",
    rf"(?<![\d.]){ADDRESS}(?!\d|\.\d)(?<!\b(?i:{VERSION_WORDS})[ .:]{{0,2}}[\d.]{{7,15}})",
    rf"(?<![\d-]){YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])",
    rf"(?<![\d./-])(?:0?[1-9]|[12]\d|3[01])(?<date>[./-])(?:0?[1-9]|[12]\d|3[01])\k<date>{YEAR}(?![\d/-]|\.\d)",
    r"\(\d{2,5}\)[ -]?\d{3,4}[ -]?\d{3,5}(?!\d)",
    r"(?<![\d.-])0[1-9](?<pair>[ .-])\d\d(?:\k<pair>\d\d){3}(?![\d-]|\.\d)",
    r"(?<![\d.-])\d{3}(?<part>[.-])\d{3}\k<part>\d{4}(?![\d-]|\.\d)",
    *map(_after_phone_word, [r"0[1-9]\d{8}", r"0[1-9]\d{1,3}[ /-]\d{5,8}", r"[679]\d\d \d{3} \d{3}"]),
]
ROUNDS = 8
#: Days from 1800 to 2199, a whole cycle of the calendar, as a product for the network's two halves.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 189, 773


def _keyed(key: str, number: str) -> str:
    """SQL for a pseudo-random number below 2**60 that depends on the key."""
    return f"cast(conv(substring(sha2(concat_ws(':', '{key}', {number}), 256), 1, 15), 16, 10) as bigint)"


def _feistel(high: str, low: str, high_size: str, low_size: str, key: str) -> str:
    """SQL for a struct (h, l): the permuted halves of a number, where h stays below high_size and l below low_size."""
    new_low = f"pmod(s.l + {_keyed(key, 'i, s.h')} % {low_size}, {low_size})"
    new_high = f"pmod(s.h + {_keyed(key, 'i, s.l')} % {high_size}, {high_size})"
    step = f"if(i % 2 = 0, named_struct('h', s.h, 'l', {new_low}), named_struct('h', {new_high}, 'l', s.l))"
    start = f"named_struct('h', cast({high} as bigint), 'l', cast({low} as bigint))"
    return f"aggregate(sequence(1, {ROUNDS}), {start}, (s, i) -> {step})"


def _with(value: str, name: str, body: str) -> str:
    """SQL that computes ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _digits(digits: str, key: str) -> str:
    """SQL that permutes a string of two or more digits."""
    half = f"cast(length({digits}) div 2 as int)"
    rest = f"(length({digits}) - {half})"
    sizes = [f"cast(power(10, {n}) as bigint)" for n in (half, rest)]
    halves = _feistel(f"substring({digits}, 1, {half})", f"substring({digits}, {half} + 1)", *sizes, key)
    return _with(halves, "f", f"concat(lpad(cast(f.h as string), {half}, '0'), lpad(cast(f.l as string), {rest}, '0'))")


def _luhn(digits: str) -> str:
    """SQL for the sum that a check digit makes a multiple of 10; ``digits`` excludes the check digit."""
    doubled = f"cast(substring({digits}, length({digits}) - i, 1) as int) * (2 - i % 2)"
    return f"aggregate(sequence(0, length({digits}) - 1), 0L, (t, i) -> t + ({doubled}) div 10 + ({doubled}) % 10)"


def _formatted(value: str, digits: str) -> str:
    """SQL that puts new digits in place of those of ``value``, leaving all other characters."""
    place = f"length(regexp_replace(substring({value}, 1, p), '[^0-9]', ''))"
    one = f"if(substring({value}, p, 1) rlike '[0-9]', substring({digits}, {place}, 1), substring({value}, p, 1))"
    return f"array_join(transform(sequence(1, length({value})), p -> {one}), '')"


def _valid(value: str) -> str:
    """SQL for whether the last digit of ``value`` is the right check digit."""
    return _with(f"regexp_replace({value}, '[^0-9]', '')", "d", f"pmod(10 - {_luhn('substring(d, 1, length(d) - 1)')} % 10, 10) = cast(right(d, 1) as int)")


def _marked(run: str) -> str:
    """SQL for a run of digits, spaces and dashes with its card numbers between OPEN and CLOSE."""
    joined = "array_join(slice(g, i + 1, n), '')"
    spans = f"transform(sequence(least(size(g) - i, 19), 1, -1), n -> named_struct('n', n, 'all', {joined}, 'card', regexp_replace({joined}, '[ -]+$', '')))"
    cards = f"filter({spans}, c -> if(c.card rlike '^[0-9]([ -]?[0-9]){{12,18}}$', {_valid('c.card')}, false))"
    put = f"concat(s.out, '{OPEN}', f.card, '{CLOSE}', substring(f.all, length(f.card) + 1))"
    step = _with(f"get({cards}, 0)", "f", f"if(f is null, named_struct('next', i + 1, 'out', concat(s.out, g[i])), named_struct('next', i + f.n, 'out', {put}))")
    return _with(f"regexp_extract_all({run}, '[0-9]+[ -]*', 0)", "g", f"""aggregate(sequence(0, size(g) - 1), named_struct('next', 0, 'out', ''),
        (s, i) -> if(i < s.next, s, {step}), s -> s.out)""")


def _pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of one match."""
    digits = f"regexp_replace({value}, '[^0-9]', '')"
    name = f"translate(substring(sha2(concat_ws(':', '{key}', lower({value})), 256), 1, 16), '0123456789', 'ghijklmnop')"
    mail = f"concat({name}, substring({value}, instr({value}, '@')))"

    country = f"length(substring_index(translate({value}, ' (.', '---'), '-', 1)) - 1"
    kept = f"CASE WHEN {value} LIKE '0%' THEN 1 WHEN {value} NOT LIKE '+%' THEN 0 WHEN {country} between 1 and 3 THEN {country} ELSE 1 END"
    phone = _with(f"named_struct('d', {digits}, 'k', {kept})", "n", _with(
        f"concat(substring(n.d, 1, n.k), {_digits('substring(n.d, n.k + 1)', key)})", "m", _formatted(value, "m")))

    octets = [f"cast(split({value}, '[.]')[{i}] as bigint)" for i in range(4)]
    halves = _feistel(f"{octets[0]} * 256 + {octets[1]}", f"{octets[2]} * 256 + {octets[3]}", "65536", "65536", key)
    address = _with(halves, "f", "concat_ws('.', f.h div 256, f.h % 256, f.l div 256, f.l % 256)")

    slashed = f"translate({value}, '.-', '//')"
    read = f"coalesce(try_to_date({value}, 'yyyy-MM-dd'), try_to_date({slashed}, 'd/M/yyyy'), try_to_date({slashed}, 'M/d/yyyy'))"
    mark = f"substring(regexp_replace({value}, '[0-9]', ''), 1, 1)"
    parts = f"if({slashed} rlike '^[0-9]{{2}}/[0-9]{{2}}/', array('dd', 'MM', 'yyyy'), array('d', 'M', 'yyyy'))"
    turned = f"if(try_to_date({slashed}, 'd/M/yyyy') is null, array(p[1], p[0], p[2]), p)"
    form = f"if({value} rlike '^[0-9]{{4}}-', 'yyyy-MM-dd', array_join({_with(parts, 'p', turned)}, {mark}))"
    halves = _feistel(f"t.day div {DAYS_LOW}", f"t.day % {DAYS_LOW}", str(DAYS_HIGH), str(DAYS_LOW), key)
    new = _with(halves, "f", f"date_format(date_add(date'{FIRST_DAY}', cast(f.h * {DAYS_LOW} + f.l as int)), t.form)")
    date = _with(f"named_struct('day', datediff({read}, date'{FIRST_DAY}'), 'form', {form})", "t", f"if(t.day is null, {value}, {new})")

    body = f"substring({digits}, 1, length({digits}) - 1)"
    check = "cast(pmod(10 - {} % 10, 10) as string)"
    plain = f"translate({value}, '{OPEN}{CLOSE}', '')"
    card = _with(_digits(body, key), "b", _with(f"concat(b, {check.format(_luhn('b'))})", "m", _formatted(plain, "m")))
    return f"""CASE WHEN {value} LIKE '{OPEN}%' THEN {card} WHEN {value} LIKE '%@%' THEN {mail} WHEN {value} LIKE '+%' THEN {phone}
        WHEN {value} rlike '^[0-9]{{1,3}}([.][0-9]{{1,3}}){{3}}$' THEN {address}
        WHEN {value} rlike '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-][0-9]{{4}})$' THEN {date} ELSE {phone} END"""


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """Per document: doc_id, the text with pseudonyms, and how many values were replaced.

    ``key`` may hold letters and digits.  Whoever has it can tell which values belong together and reverse the numbers.
    """
    if not key.isalnum():
        raise ValueError("the key must consist of letters and digits")
    pattern = F.lit("|".join(PATTERNS))
    run = F.lit(DIGIT_RUN)
    runs = F.regexp_extract_all("text", run, F.lit(0)).alias("runs")
    marked = docs.select("doc_id", "text", runs).withColumn("marked", F.when(F.size("runs") > 0, F.array_join(F.zip_with(
        F.split("text", run, -1), F.expr(f"transform(runs, r -> {_marked('r')})"), lambda part, one: F.concat(part, F.coalesce(one, F.lit("")))), "")).otherwise(F.col("text")))
    found = marked.select("doc_id", "text", "marked", F.regexp_extract_all("marked", pattern, F.lit(0)).alias("found"))
    between = F.split("marked", pattern, -1)
    some = found.select("doc_id", "text", "marked", "found", F.when(F.size("found") > 0, F.expr(f"transform(found, v -> {_pseudonym('v', key)})")).alias("new"))
    text = F.array_join(F.zip_with(between, F.col("new"), lambda part, new: F.concat(part, F.coalesce(new, F.lit("")))), "")
    changed = F.expr("size(filter(zip_with(found, new, (a, b) -> a <> b), x -> x))")
    return some.select("doc_id", F.when(F.col("new").isNull(), F.col("text")).otherwise(text).alias("text"),
                       F.when(F.col("new").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))


def document_pseudonyms(spark: SparkSession, root: str, key: str = "documents") -> DataFrame:
    """The documents of a folder of tables with pseudonyms in place of personal numbers and dates."""
    return pseudonymised(spark.read.parquet(f"{root}/documents.parquet"), key)
