"""Pseudonyms match a pure-Python reference implementation, which also pins them across versions.

All PII here is randomly generated, and the secret is a dummy value.
"""

import hashlib
import random
import re
import string
from collections.abc import Sequence
from datetime import date, timedelta

from logsieve.llm.pseudonyms import pseudonymize
from tests.builders import collect_sorted_rows
from tests.llm.corpus import documents, make_documents, generate_text

SECRET = "test secret"
FIRST_DAY = date(1900, 1, 1)


def digest(*parts: object) -> str:
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()


def permute_values(values: Sequence, domains: list[Sequence], tweak: str) -> list:
    """Apply a Feistel permutation within the domains. Out-of-domain values raise `ValueError`."""
    ranks = [domain.index(value) for value, domain in zip(values, domains)]
    radices = [len(domain) for domain in domains]
    for round_index in range(10):
        seed = digest(
            digest(SECRET), round_index, ranks[1 - round_index % 2 :: 2], radices, tweak
        )
        for i in range(round_index % 2, len(ranks), 2):
            ranks[i] = (ranks[i] + int(digest(seed, i)[:15], 16)) % radices[i]
    return [domain[rank] for rank, domain in zip(ranks, domains)]


def replace_digits(template: str, digits: Sequence) -> str:
    return re.sub(r"\d", "{}", template).format(*digits)


def new_card(value: str) -> str:
    digits = re.findall(r"\d", value)
    # For each position, the digits ordered by their contribution to the Luhn checksum.
    digit_orders = [
        string.digits if (len(digits) - n) % 2 else "0516273849"
        for n in range(len(digits))
    ]
    terms = [order.index(digit) for digit, order in zip(digits, digit_orders)]
    if sum(terms) % 10:
        raise ValueError("wrong check digit")
    mutable_mask = [
        n >= 4 and n % 4 < 3 and n < len(terms) - 1 for n in range(len(terms))
    ]
    new_terms = permute_values(
        terms,
        [
            range(10) if is_mutable else [term]
            for term, is_mutable in zip(terms, mutable_mask)
        ],
        "card",
    )
    for start in range(4, len(terms), 4):
        last = min(start + 4, len(terms)) - 1
        new_terms[last] = (
            sum(terms[start : last + 1]) - sum(new_terms[start:last])
        ) % 10
    return replace_digits(
        value, [order[term] for term, order in zip(new_terms, digit_orders)]
    )


def new_ssn(value: str) -> str:
    domains = [[*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)]
    return "{:03}-{:02}-{:04}".format(
        *permute_values([*map(int, value.split("-"))], domains, "ssn")
    )


def new_address(value: str) -> str:
    octets = value.split(".")
    domain_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    new_octets = permute_values(
        [*map(int, octets)], [domain_by_length[len(octet)] for octet in octets], "ipv4"
    )
    return ".".join(map(str, new_octets))


def new_date(value: str) -> str:
    original = candidate = date.fromisoformat(value)
    while True:
        rank = divmod((candidate - FIRST_DAY).days, 4297)
        high, low = permute_values(rank, [range(17), range(4297)], "date")
        candidate = FIRST_DAY + timedelta(high * 4297 + low)
        if (candidate.day > 12) == (original.day > 12):
            return candidate.isoformat()


def new_phone(value: str) -> str:
    digits = re.findall(r"\d", value)
    prefix_length = int(value.startswith("+"))
    new_digits = permute_values(
        digits[prefix_length:], [string.digits] * (len(digits) - prefix_length), "phone"
    )
    return replace_digits(value, digits[:prefix_length] + new_digits)


def new_email(value: str) -> str:
    local_part, domain = value.split("@")
    alphabets = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    char_domains = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in local_part
    ]
    return (
        "".join(permute_values(local_part, char_domains, f"email@{domain.lower()}"))
        + f"@{domain}"
    )


def candidates(rng: random.Random) -> list[tuple]:
    """Generate one possibly invalid value per PII kind, paired with its replacement function."""

    def fill_random_template(*templates: str) -> str:
        return re.sub("#", lambda _: rng.choice(string.digits), rng.choice(templates))

    date_str = (
        f"{rng.randint(1880, 2120)}-{rng.randint(1, 13):02}-{rng.randint(1, 31):02}"
    )
    local_part = "x" + "".join(rng.choices("abzAQZ059._+-", k=rng.randrange(12)))
    return [
        (
            "card",
            fill_random_template(
                "4### #### #### ####", "3###-######-#####", "5" + "#" * 12
            ),
            new_card,
        ),
        ("ssn", fill_random_template("###-##-####", "66#-0#-####"), new_ssn),
        ("ipv4", ".".join(str(rng.randrange(280)) for _ in range(4)), new_address),
        ("date", date_str, new_date),
        ("phone", fill_random_template("(###) ###-####", "+4# ## #######"), new_phone),
        (
            "email",
            f"{local_part}@{rng.choice(['example.com', 'Example.org'])}",
            new_email,
        ),
    ]


def test_texts_and_spans_match_reference_implementation(spark):
    rng, texts, expected = random.Random(0), [], []
    for doc_id in range(300):
        input_text, expected_text, spans = "", "", []
        for kind, value, replace in rng.sample(candidates(rng), 5):
            separator = f"; {generate_text(rng, 3, 'cc')} "
            input_text = input_text + separator + value
            expected_text = expected_text + separator
            try:
                expected_text += replace(value)
                spans.append(
                    {
                        "kind": kind,
                        "start": len(expected_text) - len(value),
                        "end": len(expected_text),
                    }
                )
            except ValueError:
                expected_text += value
        texts.append(input_text)
        expected.append((doc_id, expected_text, spans))
    pseudonymized_df = pseudonymize(documents(spark, make_documents(texts)), SECRET)
    assert (
        collect_sorted_rows(pseudonymized_df, "doc_id", "text", "pii_spans") == expected
    )
    assert len({span["kind"] for *_, spans in expected for span in spans}) == 6
