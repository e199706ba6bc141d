"""Personal data: plain spans against the patterns, disguised ones mapped back.

All addresses and numbers here are made up for the test.
"""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from recordflow.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def by_pattern(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and pii.passes_luhn(digits)
                    or kind == "phone" and 8 <= len(digits) <= 15):
                found.append((kind, *match.span()))
    return found


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "x@y.z", "1", "25", "4111 1111-1111 1111", "+1 (2", " ", "-", "é", "0.1", "٣", "300."])))
def test_plain_spans_follow_the_patterns(parts):
    text = "".join(parts)
    assert pii.find_plain(text) == by_pattern(text)


def test_disguises_map_back_to_the_source():
    cases = {
        "write to ann.lee [at] example [dot] org now": ("email", "ann.lee [at] example [dot] org"),
        "Ünï: bob at mail dot example dot com.": ("email", "bob at mail dot example dot com"),
        "or cаrl@exаmple.org (Cyrillic)": ("email", "cаrl@exаmple.org"),
        "call +one five five five oh one two three four now": ("phone", "+one five five five oh one two three four"),
        "host one nine two dot zero dot two dot seven up": ("ip", "one nine two dot zero dot two dot seven"),
        "card four 1 1 1 1 1 1 1 1 1 1 1 1 1 1 one.": ("card", "four 1 1 1 1 1 1 1 1 1 1 1 1 1 1 one"),
        "ip １９２.0.2.7": ("ip", "１９２.0.2.7"),
    }
    for text, (kind, source) in cases.items():
        _, extra = pii.find_identifiers(text)
        assert [(k, text[a:b]) for k, a, b in extra] == [(kind, source)], text


def test_a_plain_fragment_does_not_hide_the_whole():
    cases = {
        "cаrl@example.org": ("email", "rl@example.org"),
        "john@mail.example dot com": ("email", "john@mail.example"),
        "jаne@mail.exаmple dot com": ("email", "ne@mail.ex"),
        "+1 415 555 01 two three": ("phone", "+1 415 555 01"),
    }
    for text, (kind, fragment) in cases.items():
        base, extra = pii.find_identifiers(text)
        assert [(k, text[a:b]) for k, a, b in base] == [(kind, fragment)], text
        assert extra == [(kind, 0, len(text))], text


def test_an_ordinary_at_before_an_address_is_no_at_sign():
    cases = {
        "mail me at jane.doe [at] example [dot] com": "jane.doe [at] example [dot] com",
        "reach me at john dot smith at example dot com": "john dot smith at example dot com",
        "mail me at jane.doe+news [at] example.com, or at home": "jane.doe+news [at] example.com",
        "ask for me at desk.two at ann.lee at example dot org": "ann.lee at example dot org",
    }
    for text, source in cases.items():
        base, extra = pii.find_identifiers(text)
        assert (base, [(k, text[a:b]) for k, a, b in extra]) == ([], [("email", source)]), text
    assert pii.find_identifiers("mail me at jane dot doe@example.com")[1] == [("email", 11, 35)]


def test_a_bare_at_goes_with_any_top_level_domain():
    for address in ("anna at example.ch", "anna at example.it", "anna at mail.example.ca", "anna at example.info", "anna AT example.com",
                    "ANNA AT EXAMPLE.COM", "Anna At Example.Org", "anna at example.museum", "anna at example.com.au"):
        text = f"Write to {address}, please."
        assert [(k, text[a:b]) for k, a, b in pii.find_identifiers(text)[1]] == [("email", address)], text


def test_web_sites_in_sentences_are_no_addresses():
    for text in ("Find out more at example.com", "The meeting is at example.org", "Contact us at example.com.", "Visit us at example dot com",
                 "Tickets at example.net", "He works at example.com and she does too", "Sign up at example.com", "Email us at example.org",
                 "Our office at example.org", "Version 3 at example.com", "The best prices at shop.example.com!"):
        assert pii.find_identifiers(text) == ([], []), text


def test_more_disguises():
    cases = {
        "host 192 dot 0 dot 2 dot 7 is down": ("ip", "192 dot 0 dot 2 dot 7"),
        "host 192[.]0[.]2[.]7 is down": ("ip", "192[.]0[.]2[.]7"),
        "to 𝐚𝐧𝐧@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐨𝐫𝐠 now": ("email", "𝐚𝐧𝐧@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐨𝐫𝐠"),
        "to a\u200bnn\u200b@exam\u00adple.org\u200b now": ("email", "a\u200bnn\u200b@exam\u00adple.org"),
        "E-mail: anna at example.com": ("email", "anna at example.com"),
        "her address is anna at example.com": ("email", "anna at example.com"),
        "anna.lee at example.com knows": ("email", "anna.lee at example.com"),
        "anna7 at example.com knows": ("email", "anna7 at example.com"),
    }
    for text, (kind, source) in cases.items():
        assert [(k, text[a:b]) for k, a, b in pii.find_identifiers(text)[1]] == [(kind, source)], text


def test_ordinary_prose_is_left_alone():
    for text in ("We met at noon. The dot at the end is one of two or three.", "one two three", "look at the map.It shows",
                 "She is at home.He left", "look at config.yaml", "look at prod.config.JSON.", "prices at e.g. noon",
                 "at one at two at three", None, "", "Привет, как дела? 12.5 at 3.45"):
        assert pii.find_identifiers(text) == ([], [])


def test_long_odd_texts_take_linear_time():
    began = time.time()
    for part in ("a", "1", "@", "a@", "1.", "+1 ", "one ", " at ", " at a.b", "x at a.", "dot ", "(", "a.", "а", "a@b", "one dot "):
        pii.find_identifiers(part * 100_000)
    assert time.time() - began < 60


def test_rows(spark):
    df = spark.createDataFrame([(1, "a@b.c", 0), (1, None, 0), (None, "x at y dot org", 0)], "doc_id bigint, text string, plain int")
    got = sorted((str(r.doc_id), [tuple(s) for s in r.plain], [tuple(s) for s in r.disguised]) for r in pii.find_personal_data(df).collect())
    assert got == [("1", [], []), ("1", [("email", 0, 5)], []), ("None", [], [("email", 0, 14)])]
    assert pii.find_personal_data(df.limit(0)).count() == 0
