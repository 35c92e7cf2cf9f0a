"""Replaced personal data: nothing of the original is left, and the form, identity and distinctness are kept."""

import re

from kalends.llm import jobs, surrogates

FORMS = re.compile(r"[\w.%+-]+@[\w.-]+\.\w+|\+\d+ \(\d+\) \d+-\d+|(?<![\w.])\d+\.\d+\.\d+\.\d+|(?<!\w)\d{16}(?!\w)")


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_documents_keep_all_but_personal_data(spark, small_tables):
    before = {r.doc_id: r for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    after = jobs.documents_without_personal_data(spark, small_tables).collect()
    assert len(after) == len(before)
    new = {}
    for row in after:
        old = before[row.doc_id]
        was, now = FORMS.findall(old.text or ""), FORMS.findall(row.text or "")
        assert len(was) == len(now) == row.n_replaced and not set(was) & set(now)
        assert FORMS.sub("#", old.text or "") == FORMS.sub("#", row.text or "") and (old.text is None) == (row.text is None)
        for a, b in zip(was, now):
            assert new.setdefault(a, b) == b
            assert not re.fullmatch(r"\d{16}", a) or luhn(b) and b[0] == a[0]
    assert len(new) > 10 and len(set(new.values())) == len(new)


def test_forms_of_made_up_people(spark):
    # Nobody's data: made up for the test.
    texts = [
        "Mrs. Anna Berg met Mr Berg and Frau Berg; ANNA wrote to Anna.B@Mail.example.org, anna.b@mail.example.org.",
        "Card 4111-1111-1111-1111 or 4111111111111111; call +49 30 1234 5678 or (555) 010-9999 from 10.0.0.1.",
        "Госпожа Анна Иванова", "Mr. JOHN SMITH", None, "", "No data in 2024, version 4.0, 12345 items", "x" * 100_000 + " a@b.co",
    ]
    docs = spark.createDataFrame([(k, t, 9) for k, t in enumerate(texts)], "doc_id int, text string, n_replaced int")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    people = re.fullmatch(r"Mrs\. ([A-Z][a-z]+la) ([A-Z][a-z]+s) met Mr (\w+) and Frau (\w+); ([A-Z]+) wrote to (\S+), (\S+)\.", got[0].text)
    assert people and people[2] == people[3] == people[4] != "Berg" and people[5] == people[1].upper() and people[6] == people[7]
    numbers = re.fullmatch(r"Card (4\d{3}-\d{4}-\d{4}-\d{4}) or (\d{16}); call (\+49 \d\d \d{4} \d{4}) or (\(\d{3}\) \d{3}-\d{4}) from (24\d|25[0-4])\.\d+\.\d+\.\d+\.", got[1].text)
    assert numbers and numbers[1].replace("-", "") == numbers[2] and luhn(numbers[2]) and numbers[3] != "+49 30 1234 5678"
    assert re.fullmatch("Госпожа [А-Я][а-я]+ [А-Я][а-я]+", got[2].text) and "Иванова" not in got[2].text
    assert re.fullmatch(r"Mr\. [A-Z]+ [A-Z]+", got[3].text)
    assert [got[k].text for k in (4, 5, 6)] == texts[4:7] and [got[k].n_replaced for k in range(8)] == [6, 5, 1, 1, 0, 0, 0, 1]
    assert surrogates.replace_personal_data(docs.limit(0), "key").collect() == []


def test_names_are_replaced_wherever_a_text_has_them(spark):
    # Nobody's data: made up for the test.
    texts = [
        "Anna's letter: Mr. Will Berg will meet Miss Anna, not Annabel. (BERG) Mrs. Anna Holm and Will Berg, a@b.co Holm",
        "Anna Berg, to whom no title is given",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    form = r"(\w+)'s letter: Mr\. (\w+) (\w+) will meet Miss (\w+), not Annabel\. \((\w+)\) Mrs\. (\w+) (\w+) and (\w+) (\w+), \S+@\S+ (\w+)"
    anna, will, berg, anna_2, berg_2, anna_3, holm, will_2, berg_3, holm_2 = re.fullmatch(form, got[0].text).groups()
    assert anna == anna_2 == anna_3 and will == will_2 and berg == berg_3 == berg_2.capitalize() and berg_2.isupper() and holm == holm_2
    assert len({anna, will, berg, holm, "Anna", "Will", "Berg", "Holm"}) == 8 and got[0].n_replaced == 9
    assert (got[1].text, got[1].n_replaced) == (texts[1], 0)


def test_taken_replacements_are_drawn_again(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(surrogates, "_drawn", lambda kind, entity, draws, key: F.concat(F.lit("n"), draws))
    entities = spark.createDataFrame([("ip", e) for e in ("a", "b", "n0", "c")], "kind string, entity string")
    got = {r.entity: r.new for r in surrogates.draw_surrogates(entities, "k").collect()}
    assert len(set(got.values())) == 4 and not set(got.values()) & set(got)


def test_phone_numbers_stay_distinct_with_their_country_codes(spark):
    # Nobody's numbers: made up for the test. So few digits follow the country code that some first draws are taken.
    numbers = [f"+{country} {n // 100:02d} {n % 100:02d}" for country in ("1", "49", "358") for n in range(0, 10_000, 29)]
    docs = spark.createDataFrame(list(enumerate([*numbers, "+49 1234 5678, +4912345678"])), "doc_id int, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    new = [got[k] for k in range(len(numbers))]
    assert [n.split()[0] for n in new] == [n.split()[0] for n in numbers]
    assert len(set(new)) == len(new) and not set(new) & set(numbers)
    spaced, plain = got[len(numbers)].split(", ")
    assert spaced.replace(" ", "") == plain and plain.startswith("+49")


def test_dates_are_no_phone_numbers(spark):
    # Nobody's numbers: made up for the test.
    plain = [
        "On 2024-01-15, 12.05.2024, 05-31-2024 and 12.05.24.", "2024-01-15 10:30 to 2024-02-20 11:45", "17 2024-01-15 2024-02-20 2024-03-01",
        "12.05.2024 10:30, 12.05.2024-15.05.2024", "(1) 2024-01-15 (2) 12.05.2024", "2024-01-15T10:30:00Z 2024.01.15 1.5.2024 10",
    ]
    mixed = ["555-010-9999 2024-01-15", "2024-01-15-555-010-9999", "+49 30 1234 5678 12.05.2024"]
    numbers = ["01.02.03.04.05", "22-10-15", "(030) 12.05.24", "2024-555-0199", "4111 1111 1111 1111"]
    docs = spark.createDataFrame(list(enumerate(plain + mixed + numbers)), "doc_id int, text string")
    got = [r for _, r in sorted((r.doc_id, r) for r in surrogates.replace_personal_data(docs, "key").collect())]
    assert [(r.text, r.n_replaced) for r in got[: len(plain)]] == [(text, 0) for text in plain]
    assert [r.n_replaced for r in got[len(plain) :]] == [1] * len(mixed + numbers)
    first, second, third = (r.text for r in got[len(plain) : len(plain) + 3])
    assert first.endswith(" 2024-01-15") and second.startswith("2024-01-15-") and third.endswith(" 12.05.2024")
    assert not {r.text for r in got} & set(mixed + numbers)
