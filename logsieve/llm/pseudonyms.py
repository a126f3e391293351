"""Format-preserving pseudonymization of PII. Pseudonyms keep the original format and length.

Only valid values are replaced, and their pseudonyms are valid too: a card number keeps a correct
check digit, and a date remains a valid calendar date. The mapping is a keyed permutation, so equal
values get equal pseudonyms across documents, distinct values never collide, and anyone with the
secret can restore them. It uses only built-in Spark functions, with no lookup table or shuffle.

| Kind | Recognized as | Preserved |
| --- | --- | --- |
| `email` | up to 64 Latin, Greek or Cyrillic characters at a domain | domain, case, punctuation |
| `card` | 13 to 19 digits, plain or grouped, passing the Luhn check | the first four digits |
| `ssn` | `123-45-6789`, with an area, group and serial that can be issued | |
| `date` | `2001-12-31`, `2001/12/31`, `31.12.2001`, `31/12/2001`, `12/31/2001`; 1900 to 2099 | |
| `ipv4` | four octets up to 255 | the number of digits in each |
| `phone` | `+` and 8 to 15 digits, `(123) 456-7890` or `1-123-456-7890` | first country code digit |

Candidates may overlap, in which case the first valid one is used. To be reversible, a pseudonym
must parse the same way as the original value. Each four-digit card group therefore preserves its
contribution to the Luhn sum, and a day that could be mistaken for a month (1-12) stays in that range.

Pseudonymization is not anonymization: frequencies and formats remain visible.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    day,
    decode,
    floor,
    format_string,
    get,
    inline,
    isnotnull,
    left,
    lit,
    log2,
    lower,
    lpad,
    make_valid_utf8,
    month,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    year,
    zip_with,
)

from logsieve.llm.feistel import let, permute

# Maps (digits, radices, tweak) to the permuted digits.
Cipher = Callable[[Column, Column, Column], Column]

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# Factors of 73,049, the number of days in the supported date range.
_DAY_RADICES = (17, 4297)
# Areas 001 to 899 excluding 666, groups 01 to 99, and serials 0001 to 9999.
_SSN_RADICES = (898, 99, 9999)
_UNISSUED_AREA = 666
# Cycle-walking limit. The odds of a date needing this many iterations are one in 10**16.
_MAX_DAY_TRIES = 100

# Inclusive character ranges. Each character of an email's local part is permuted within its range.
_ALPHABETS = (
    "az",
    "AZ",
    "09",
    "àö",
    "øÿ",
    "ÀÖ",
    "ØÞ",
    "Āɏ",
    "αω",
    "ΑΡ",
    "ΣΩ",
    "аџ",
    "ЀЯ",
    "Ḁỿ",
)
# Non-ASCII Latin, Greek and Cyrillic letters, plus combining accents.
_NON_ASCII_LETTERS = r"\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u052F\u1E00-\u1EFF"


@dataclass(frozen=True)
class _PiiFormat:
    """A PII format. `replace` returns the pseudonym for a `pattern` match, or null if it is invalid.

    A number connected to more digits by one of the `joiners` is treated as part of a longer token
    and not matched, unless those digits have the same format.
    """

    kind: str
    pattern: str
    replace: Callable[[Column, Cipher], Column]
    joiners: str = ""

    def on_its_own(self) -> str:
        value = f"(?:{self.pattern})"
        joiner = f"[{self.joiners}]"
        lookbehind = rf"(?:(?<!\d{joiner})|(?<={value}{joiner}))"
        return rf"{lookbehind}{value}(?:(?!{joiner}\d)|(?={joiner}{value}))"


def pseudonymize(documents: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize `text` and set `pii_spans` to each pseudonym's `kind`, `start` and `end`.

    Spans use zero-based character offsets with an exclusive end. Rows are processed independently.
    Null text stays null and has no spans, and other columns are unchanged. Empty input is supported.
    """
    rewritten = _rewrite(col("row.text"), secret, inverse=False)
    nested_df = documents.drop("pii_spans").select(struct("*").alias("row"))
    # Use a generator so that the optimizer does not duplicate the expression for each struct field.
    rewritten_df = nested_df.select("row", inline(array(rewritten)))
    row = col("row").withField("text", col("text")).withField("pii_spans", col("spans"))
    return rewritten_df.select(row.alias("row")).select("row.*")


def pseudonymized_text(column: str, secret: str) -> Column:
    """Return the text that `pseudonymize` produces, without the spans."""
    return _rewrite(col(column), secret, inverse=False)["text"]


def restored_text(column: str, secret: str) -> Column:
    """Restore the original text from the output of `pseudonymized_text`."""
    return _rewrite(col(column), secret, inverse=True)["text"]


def _rewrite(text: Column, secret: str, inverse: bool) -> Column:
    """Return a struct of the rewritten `text` and its PII `spans`."""
    if not secret:
        raise ValueError("The secret must not be empty")

    def cipher(digits: Column, radices: Column, tweak: Column) -> Column:
        return let(
            radices,
            lambda bound_radices: permute(
                digits, bound_radices, tweak, secret, inverse
            ),
        )

    def build_replacement(value: Column) -> Column:
        branches = (
            when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"),
                struct(
                    lit(fmt.kind).alias("kind"), fmt.replace(value, cipher).alias("new")
                ),
            )
            for fmt in _FORMATS
        )
        return coalesce(*branches).withField("old", value)

    def replace_matches(matches: Column) -> Column:
        unchanged = struct(text.alias("text"), array().alias("spans"))
        pieces = let(
            _locate_candidates(text, transform(matches, build_replacement)),
            lambda located: _cut(text, located),
        )
        return when(size(matches) > 0, let(pieces, _assemble_text)).otherwise(unchanged)

    return let(
        regexp_extract_all(coalesce(text, lit("")), lit(_CANDIDATE_PATTERN), 1),
        replace_matches,
    )


def _locate_candidates(text: Column, candidates: Column) -> Column:
    """Return the valid candidates with their `start` and `end` byte offsets."""

    def add_offsets(value: Column, padded_start: Column) -> Column:
        end = padded_start - 1 + octet_length(value.old)
        return value.withField("start", padded_start - 1).withField("end", end)

    # Prepend a space so that a candidate at offset 0 still splits the text.
    segments = split(concat(lit(" "), text), _CANDIDATE_PATTERN)
    starts = _prefix_sums(transform(segments, lambda segment: octet_length(segment)))
    return F.filter(
        zip_with(candidates, starts, add_offsets), lambda value: isnotnull(value.new)
    )


def _cut(text: Column, candidates: Column) -> Column:
    """Split the text into pieces for `_assemble_text`, skipping matches that overlap an earlier one."""

    def make_state(end: Column, skipped: Column) -> Column:
        return struct(end.alias("end"), skipped.alias("passed"))

    def track_overlaps(acc: Column, value: Column) -> Column:
        accepted = when(value.start >= acc.end, make_state(value.end, acc.passed))
        return accepted.otherwise(
            make_state(acc.end, array_append(acc.passed, value.number))
        )

    def build_pieces(selected: Column, text_bytes: Column) -> Column:
        def build_piece(start: Column, value: Column) -> Column:
            length = coalesce(value.start, F.length(text_bytes)) - start
            prefix = substring(text_bytes, start + 1, length).cast("string")
            return struct(prefix.alias("before"), value.alias("value"))

        return zip_with(array_prepend(selected.end, 0), selected, build_piece)

    indexed = transform(
        candidates, lambda value, index: value.withField("number", index)
    )
    skipped = aggregate(
        indexed, make_state(lit(0), array().cast("array<int>")), track_overlaps
    ).passed
    selected = transform(
        array_except(indexed.number, skipped), lambda index: candidates[index]
    )
    # Slice by bytes, because slicing by characters has to scan the string up to each offset.
    text_bytes = make_valid_utf8(text).cast("binary")
    return zip_with(array(selected), array(text_bytes), build_pieces)[0]


def _assemble_text(pieces: Column) -> Column:
    """Concatenate the pieces and compute their spans. All but the last piece end in a replacement."""

    def render_piece(piece: Column) -> Column:
        return concat(piece.before, coalesce(piece.value.new, lit("")))

    def build_span(piece: Column, end: Column) -> Column:
        start = end - F.length(piece.value.new)
        return struct(
            piece.value.kind.alias("kind"), start.alias("start"), end.alias("end")
        )

    def build_result(texts: Column) -> Column:
        ends = _prefix_sums(transform(texts, lambda part: F.length(part)))
        spans = F.filter(
            zip_with(pieces, ends, build_span), lambda span: isnotnull(span.start)
        )
        return struct(concat_ws("", texts).alias("text"), spans.alias("spans"))

    return let(transform(pieces, render_piece), build_result)


def _prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, avoiding quadratic-time array appends."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(exponents, values, scan_step)

    return let(numbers.cast("array<int>"), scan)


def _numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in `value` with `digits`, preserving all other characters."""
    pairs = zip_with(
        split(value, r"\d"), digits, lambda sep, digit: concat_ws("", sep, digit)
    )
    return concat_ws("", pairs)


def _permute_digits(digits: Column, kind: str, cipher: Cipher) -> Column:
    return cipher(digits, array_repeat(lit(10), size(digits)), lit(kind))


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Permute the Luhn sum terms, adjusting the last term of each group to preserve the checksum."""

    def map_alternate_digits(digits: Column, lookup: list[int]) -> Column:
        def map_digit(digit: Column, index: Column) -> Column:
            return when((size(digits) - index) % 2 == 0, lit(lookup)[digit]).otherwise(
                digit
            )

        return transform(digits, map_digit)

    def replace(terms: Column) -> Column:
        def is_group_end(index: Column) -> Column:
            return (index % 4 == 3) | (index == size(terms) - 1)

        def radix_at(index: Column) -> Column:
            return when((index < 4) | is_group_end(index), 1).otherwise(10)

        def build_digits(permuted: Column) -> Column:
            def resolve_term(original: Column, index: Column) -> Column:
                old_sum, new_sum = (
                    _array_sum(F.slice(values, index - index % 4 + 1, 4))
                    for values in (terms, permuted)
                )
                check_term = when(is_group_end(index), pmod(old_sum - new_sum, lit(10)))
                return when(index < 4, original).otherwise(
                    check_term.otherwise(permuted[index])
                )

            return let(
                transform(terms, resolve_term),
                lambda new_terms: map_alternate_digits(new_terms, term_to_digit),
            )

        free_terms = transform(terms, lambda term, index: term % radix_at(index))
        permuted = cipher(
            free_terms, transform(terms, lambda _, index: radix_at(index)), lit("card")
        )
        return when(
            _array_sum(terms) % 10 == 0,
            _replace_digits(value, let(permuted, build_digits)),
        )

    digit_to_term = [sum(divmod(2 * digit, 10)) for digit in range(10)]
    term_to_digit = [digit_to_term.index(term) for term in range(10)]
    return let(
        let(
            _numbers(value, r"\d"),
            lambda digits: map_alternate_digits(digits, digit_to_term),
        ),
        replace,
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    def replace(digits: Column) -> Column:
        prefix_length = value.rlike(r"^(?:\+|1[.-])").cast("int")
        permuted = _permute_digits(
            F.slice(digits, prefix_length + 1, size(digits)), "phone", cipher
        )
        formatted = _replace_digits(
            value, concat(F.slice(digits, 1, prefix_length), permuted)
        )
        return when(size(digits).between(8, 15), formatted)

    return let(_numbers(value, r"\d"), replace)


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + 1 + (ranks[0] + 1 >= _UNISSUED_AREA).cast("int")
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def replace(parts: Column) -> Column:
        area = parts[0]
        is_valid = (array_min(parts) > 0) & (area < 900) & (area != _UNISSUED_AREA)
        ranks = array(
            area - 1 - (area > _UNISSUED_AREA).cast("int"), parts[1] - 1, parts[2] - 1
        )
        return when(
            is_valid,
            let(cipher(ranks, lit(list(_SSN_RADICES)), lit("ssn")), format_ssn),
        )

    return let(_numbers(value, r"\d+"), replace)


def _pseudonymize_ipv4(value: Column, cipher: Cipher) -> Column:
    def map_by_length(
        octets: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return transform(
            octets,
            lambda n: when(n < 10, one_digit)
            .when(n < 100, two_digits)
            .otherwise(three_digits),
        )

    def replace(octets: Column) -> Column:
        lower_bounds = map_by_length(octets, 0, 10, 100)
        ranks = zip_with(octets, lower_bounds, lambda octet, low: octet - low)
        permuted = cipher(ranks, map_by_length(octets, 10, 90, 156), lit("ipv4"))
        new_octets = zip_with(
            permuted, lower_bounds, lambda rank, low: (rank + low).cast("string")
        )
        return when(array_max(octets) <= 255, array_join(new_octets, "."))

    return let(_numbers(value, r"\d+"), replace)


def _make_date_pseudonymizer(
    year_index: int, month_index: int, day_index: int, template: str
) -> Callable[[Column, Cipher], Column]:
    """Build a date pseudonymizer for the given field order. `template` takes year, month and day."""

    def format_date(new_date: Column) -> Column:
        return format_string(template, year(new_date), month(new_date), day(new_date))

    def pseudonymize_date(value: Column, cipher: Cipher) -> Column:
        def replace(original: Column) -> Column:
            return when(
                original.between(_FIRST_DAY, _LAST_DAY),
                let(_cycle_walk_day(original, cipher), format_date),
            )

        parts = split(value, r"\D")
        parsed = concat_ws(
            "-", parts[year_index], parts[month_index], parts[day_index]
        ).try_cast("date")
        return let(parsed, replace)

    return pseudonymize_date


def _pseudonymize_slashed_date(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a date as MM/DD/YYYY, or as DD/MM/YYYY if the first field exceeds 12."""
    is_day_first = substring(value, 1, 2) > "12"

    def swap_if_day_first(text: Column) -> Column:
        return when(
            is_day_first, regexp_replace(text, "^(..)/(..)", "$2/$1")
        ).otherwise(text)

    return let(
        _make_date_pseudonymizer(2, 0, 1, "%2$02d/%3$02d/%1$04d")(
            swap_if_day_first(value), cipher
        ),
        swap_if_day_first,
    )


def _cycle_walk_day(original: Column, cipher: Cipher) -> Column:
    """Cycle-walk a date until its day of month is in the original's range (1-12 or 13-31)."""
    radix = _DAY_RADICES[1]

    def walk_step(current: Column, attempt: Column) -> Column:
        rank = datediff(current, lit(_FIRST_DAY))
        digits = array(floor(rank / radix), rank % radix)
        permuted = cipher(digits, lit(list(_DAY_RADICES)), lit("date"))
        next_date = let(
            permuted, lambda pair: date_add(lit(_FIRST_DAY), pair[0] * radix + pair[1])
        )
        is_done = (attempt > 0) & ((day(current) > 12) == (day(original) > 12))
        return when(is_done, current).otherwise(next_date)

    return aggregate(sequence(lit(0), lit(_MAX_DAY_TRIES)), original, walk_step)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)

    def encode_char(char: Column) -> Column:
        """Rank a character in its alphabet. Others, such as punctuation, get radix 1 and never change."""

        def contains_char(bounds: Column) -> Column:
            return char.between(left(bounds, lit(1)), right(bounds, lit(1)))

        bounds = coalesce(get(F.filter(lit(list(_ALPHABETS)), contains_char), 0), char)
        first = F.ascii(bounds)
        last = F.ascii(right(bounds, lit(1)))
        fields = {
            "first": first,
            "rank": F.ascii(char) - first,
            "radix": last - first + 1,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def decode_char(first: Column, rank: Column) -> Column:
        return decode(unhex(lpad(F.hex(first + rank), 4, "0")), "UTF-16BE")

    def replace(chars: Column) -> Column:
        permuted = cipher(chars.rank, chars.radix, concat(lit("email@"), lower(domain)))
        return concat_ws(
            "", zip_with(chars.first, permuted, decode_char), lit("@"), domain
        )

    return let(
        transform(regexp_extract_all(local_part, lit("."), 0), encode_char), replace
    )


_LOCAL_PART = rf"[\w{_NON_ASCII_LETTERS}][\w{_NON_ASCII_LETTERS}.%+-]{{0,63}}+"
_DOMAIN = rf"(?:[A-Za-z0-9{_NON_ASCII_LETTERS}-]{{1,63}}\.){{1,8}}[A-Za-z{_NON_ASCII_LETTERS}]{{2,24}}"
_EMAIL = _PiiFormat("email", f"{_LOCAL_PART}@{_DOMAIN}", _pseudonymize_email)

# The last group of a card must not be the year of a date or the start of an email address.
_GROUPED_CARD = (
    r"[1-9]\d{3}(?:[ -]\d{4}[ -]\d{4}[ -]\d{4}|[ -]\d{6}[ -]\d{4,5})(?![/-]\d\d[/-]|@)"
)
_OCTET = r"(?:0|[1-9]\d{0,2})"
_NATIONAL_PHONE = r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_NUMBER_FORMATS = (
    _PiiFormat("card", rf"[1-9]\d{{12,18}}|{_GROUPED_CARD}", _pseudonymize_card, "."),
    _PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn, "-"),
    _PiiFormat(
        "date",
        r"\d{4}-\d\d-\d\d",
        _make_date_pseudonymizer(0, 1, 2, "%1$04d-%2$02d-%3$02d"),
        "-",
    ),
    _PiiFormat(
        "date",
        r"\d{4}/\d\d/\d\d",
        _make_date_pseudonymizer(0, 1, 2, "%1$04d/%2$02d/%3$02d"),
        "/",
    ),
    _PiiFormat(
        "date",
        r"\d\d\.\d\d\.\d{4}",
        _make_date_pseudonymizer(2, 1, 0, "%3$02d.%2$02d.%1$04d"),
        ".",
    ),
    _PiiFormat("date", r"\d\d/\d\d/\d{4}", _pseudonymize_slashed_date, "/"),
    _PiiFormat("ipv4", r"\.".join([_OCTET] * 4), _pseudonymize_ipv4, "."),
    _PiiFormat("phone", _NATIONAL_PHONE, _pseudonymize_phone, ".-"),
)
_INTERNATIONAL_PHONE = _PiiFormat(
    "phone", r"\+[1-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}", _pseudonymize_phone
)
_FORMATS = (_EMAIL, *_NUMBER_FORMATS, _INTERNATIONAL_PHONE)

# A number must not be part of a word, though a time may follow a date.
_NUMBER_PATTERN = (
    rf"(?=[\d+(])(?:{'|'.join(fmt.on_its_own() for fmt in _NUMBER_FORMATS)}"
    rf"|{_INTERNATIONAL_PHONE.pattern}(?![./-]\d))(?:(?=T\d\d:)|(?!\w))"
)
# Capture each candidate in a zero-width lookahead so that candidates can overlap.
_CANDIDATE_PATTERN = (
    rf"(?<!\w)(?=((?<![{_NON_ASCII_LETTERS}]){_EMAIL.pattern}|{_NUMBER_PATTERN}))"
)
