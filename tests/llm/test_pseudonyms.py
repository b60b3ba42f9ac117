"""Pseudonyms in very long texts, in other notations, and under their own checks. All numbers are made up."""

import re
import time

from loanlens.llm import queries
from loanlens.llm.pseudonyms import Pseudonymizer, is_ssn, only_digits


def test_time_grows_with_the_length_of_a_text():
    made, size = Pseudonymizer("key"), 100_000
    for text in ("a" * size, "(" * size, "1 " * size, "1" * size, "@" * size, "a@" * size, "a." * size, "@" + "a." * size):
        for tail in ("", " jo.doe@mail.example"):
            start = time.process_time()
            new, _ = made.apply(text + tail)
            assert time.process_time() - start < 8
            assert len(new) == len(text + tail) and (not tail or "jo.doe@" not in new)


def test_names_are_found_as_a_plain_pattern_finds_them():
    text = "x jo@a.de, (ann.lee+1@mail.example.org) @b.com é_ü%@c.dd a@b@c.de -@x.yz jo@nodomain jo@1.2 A@d.ef.gh"
    names = [(m.start("name"), m.end("name")) for m in re.finditer(r"(?P<name>[\w.%+-]+)@(?:[\w-]+\.)+[^\W\d_]{2,}", text)]
    new, count = Pseudonymizer("key").apply(text)
    assert count == len(names) == 6
    same = set(range(len(text))) - {k for a, b in names for k in range(a, b)}
    assert all(new[k] == text[k] for k in same)


def test_notations_of_a_phone_number_stay_linked():
    made = Pseudonymizer("key")
    new = [made.apply(text)[0] for text in ("+49 170 1234567", "+491701234567", "+49 (170) 123-4567")]
    assert len({only_digits(text) for text in new}) == 1 and new[0].startswith("+49 ") and new[0] != "+49 170 1234567"
    assert made.apply("+1 212 555 0147")[0].startswith("+1 ") and made.apply("+353861234567")[0].startswith("+353")


def test_social_security_pseudonyms_are_valid_and_differ():
    made = Pseudonymizer("key")
    old = [f"{area:03d}-{group:02d}-{area:04d}" for area in range(1, 666, 7) for group in (1, 50, 99)]
    new = [made.apply(text)[0] for text in old]
    assert all(is_ssn(only_digits(text)) for text in new) and len(set(new)) == len(old)


def test_a_session_without_a_key_draws_its_own(spark):
    spark.conf.unset(queries.PSEUDONYM_KEY_SETTING)
    key = queries.pseudonym_key(spark)
    assert len(key) == 64 and queries.pseudonym_key(spark) == key
    spark.conf.unset(queries.PSEUDONYM_KEY_SETTING)
    assert queries.pseudonym_key(spark) != key
