import re

import pytest

from feedforge.llm.surrogates import FIRST_NAMES, _check_digit, moved, rename, replace_entities, replace_personal_data

KEY = b"made up for the test"

# All persons, addresses, numbers and keys are made up for the test.
ENTITIES = {
    "the.34@mail0.example.com": r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com",
    "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "4516744854574821": r"4\d{15}",
    "4111 1111 1111 1111": r"4\d{3} \d{4} \d{4} \d{4}",
    "205.81.33.169": r"\d+\.\d+\.\d+\.\d+",
    "681c09b8e90e7e8c9575180f595f646cf2969054": r"[0-9a-f]{40}",
    "123-45-6789": r"\d{3}-\d\d-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d",
}


@pytest.mark.parametrize("entity", ENTITIES)
def test_surrogates_have_the_form_of_the_entity(entity):
    before = 'token = "' if len(entity) == 40 else "see "
    text, count = replace_entities(f"{before}{entity}\" and {before}{entity}, end", KEY)
    found = re.fullmatch(rf'{before}({ENTITIES[entity]})" and {before}\1, end', text)
    assert found and count == 2 and entity not in text
    digits = entity.replace(" ", "")
    if digits.isdecimal():
        new = found[1].replace(" ", "")
        assert (_check_digit(new[:-1]) == int(new[-1])) == (_check_digit(digits[:-1]) == int(digits[-1]))


def test_persons_keep_gender_script_and_references():
    text = "Mrs. Anna Smith met Herr Müller and г-н Иванов. Smith left, Müller stayed; smithy."
    new, count = replace_entities(text, KEY)
    names = re.fullmatch(r"Mrs\. (\w+) (\w+) met Herr (\w+) and г-н ([А-Яа-я]+)\. \2 left, \3 stayed; smithy\.", new)
    assert names and names[1] in FIRST_NAMES["f"] and count == 5
    assert not {"Anna", "Smith", "Müller", "Иванов"} & set(names.groups())


# Made up for the test.
@pytest.mark.parametrize(
    ("text", "form"),
    [
        ("Contact Maria Lopez. Lopez answers.", r"Contact [A-Z][a-z]+ ([A-Z][a-z]{4})\. \1 answers\."),
        ("by John F. Smith-Jones, today", r"by [A-Z][a-z]+ [A-Z]\. [A-Z][a-z]{4}-[A-Z][a-z]{4}, today"),
        ("Mr. J. Smith and Smith", r"Mr\. [A-Z]\. ([A-Z][a-z]{4}) and \1"),
        ("Dr. J.R.R. Smith", r"Dr\. [A-Z]\.[A-Z]\.[A-Z]\. [A-Z][a-z]{4}"),
        ("call 555 123 4567 now", r"call \d{3} \d{3} \d{4} now"),
        ("call 01 23 45 67 89.", r"call 0\d \d\d \d\d \d\d \d\d\."),
        ("call 0171 1234567", r"call 0\d{3} \d{7}"),
        ("call (020) 7946 0958", r"call \(0\d\d\) \d{4} \d{4}"),
        ("call 079 123 45 67", r"call 0\d\d \d{3} \d\d \d\d"),
        ("from 2001:db8::8a2e:370:7334.", r"from [\da-f:]+\."),
        ("from 2001:0DB8:0:0:0:0:0:1, port 80", r"from [\da-f:]+, port 80"),
    ],
)
def test_more_forms_of_names_numbers_and_addresses(text, form):
    new, count = replace_entities(text, KEY)
    assert re.fullmatch(form, new) and count
    kept = {"Contact", "answers", "by", "today", "Mr", "Dr", "and", "call", "now", "from", "port", "80"}
    assert not {w for w in re.findall(r"[^\W\d]{3,}|\d{4,}", text) if w in new} - kept


@pytest.mark.parametrize("start", ["AKIA", "ghp_"])
def test_access_keys_of_letters_only(start):
    text = f"see {start}{'MADEUPFORTHETEST' if start == 'AKIA' else 'madeupforthetest' * 2 + 'made'} here"  # made up for the test
    new, count = replace_entities(text, KEY)
    assert count == 1 and new != text


def test_the_longest_name_at_a_place_is_replaced():
    names = {"Smith": "1", "Anna Smith": "2", "Anna Smith-Jones": "3", "O'Neil": "4"}
    text = "Anna Smith, Anna Smith-Jones, Anna Smithers, O'Neil's Smith-Rose; Blacksmith Smith"
    assert rename(text, names) == ("2, 3, Anna Smithers, 4's 1-Rose; Blacksmith 1", 5)


def test_a_long_text_with_very_many_entities():
    text = " ".join(f"Mr. A{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}er wrote u{i}@mail.example.com" for i in range(15_000))
    new, count = replace_entities(text, KEY)
    words = new.split(" ")
    assert count == 30_000 and len(set(words[1::4])) == len(set(words[3::4])) == 15_000


@pytest.mark.parametrize("text", ["", "Chapter 12, 2024-01-05, 3.14 and 1,000,000 of them.", "Donner said: key points, v1.2.3", "At 12:30:45 on 01.02.2024 12:30, std::add a1 ::b2 :: 00:1a:2b:3c:4d:5e", "01-02-2024 and 01 02 2024", "a@b", "The token ring; password policy."])
def test_other_text_stays(text):
    assert replace_entities(text, KEY) == (text, 0)


@pytest.mark.parametrize("size", [1, 2, 3, 10, 26, 1000])
def test_no_two_share_a_surrogate_and_none_keeps_its_own(size):
    new = [moved(i, size, KEY) for i in range(size)]
    assert sorted(new) == list(range(size))
    assert size == 1 or all(i != n for i, n in enumerate(new))


def test_a_surrogate_is_never_a_string_the_text_has():
    text = " ".join(f"{c}@x.example.com" for c in "abcdefghijklmnopqrstuvwxy")
    new = replace_entities(text, KEY)[0].split(" ")
    assert len(set(new)) == 25


def test_a_table(spark):
    rows = [(1, "write to me.1@mail.example.com", 5), (2, None, 5), (3, "", 5), (3, "me.1@mail.example.com", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_replaced int")
    found = replace_personal_data(spark, docs, key="made up").collect()
    assert [(r.doc_id, r.n_replaced) for r in found] == [(1, 1), (2, 0), (3, 0), (3, 1)]
    assert found[1].text is None and found[0].text.split(" ")[-1] == found[3].text
    assert not replace_personal_data(spark, docs.limit(0)).collect()


@pytest.mark.parametrize("text", ["Jan Feb Mar Apr", "Sr Software Engineer wanted. Engineer!", "Miss America won in America", "Martin Sales, Paul Street", "token: none"])
def test_ordinary_words_stay(text):
    assert replace_entities(text, KEY) == (text, 0)


def test_one_mailbox_has_one_surrogate():
    # Made-up addresses.
    new, count = replace_entities("Ann.Lee@x.example.com, ann.lee@x.example.com; Maria Lopez Manager", KEY)
    first, second = re.fullmatch(r"(\S+), (\S+); [A-Z][a-z]+ [A-Z][a-z]{4} Manager", new).groups()
    assert first == second and "lee" not in first and count == 3


def test_marked_letters_and_short_secrets_are_replaced():
    # A made-up name and secret.
    new, count = replace_entities("Mr. Łąś Żółć has token: hunter2", KEY)
    assert count == 2 and not {"Łąś", "Żółć", "hunter2"} & set(new.split()) and re.fullmatch(r"Mr\. \w{3} \w{4} has token: [a-z]{6}\d", new)
