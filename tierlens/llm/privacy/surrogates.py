"""Generate unique, keyed surrogates that preserve an entity's type, gender, script and format."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import prepare_join_side
from tierlens.distributed.staging import new_scratch_path, write_and_read
from tierlens.llm.privacy.detection import (
    GIVEN_NAME_KINDS,
    NAME_KINDS,
    STREET_NAME,
    matches,
)
from tierlens.llm.privacy.lexicon import (
    ALPHABETS,
    GIVEN_NAMES,
    HAN_SURNAMES,
    NAME_PHONEMES,
    SURNAME_STYLES,
)

# After this many collisions, names are generated from syllables instead of the lexicon, adding one per retry.
# Other formats have a finite value space, so they gain one digit per retry once it appears to be exhausted.
_MAX_LEXICON_ATTEMPTS = 3
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_HAN_CODE_POINTS = range(0x4E00, 0x9FA6)

# Half-open IPv4 octet ranges, indexed by digit count. Index 0 allows any length.
_OCTET_LOWS = [0, 1, 10, 100]
_OCTET_ENDS = [256, 10, 100, 256]


def _hash_to_index(size: Column | int, *seeds: Column) -> Column:
    return F.pmod(F.xxhash64(*seeds), F.lit(size)).cast("int")


def _pick_by_hash(options: Sequence[str], *seeds: Column) -> Column:
    return F.get(
        F.split(F.lit(" ".join(options)), " "), _hash_to_index(len(options), *seeds)
    )


def _scramble(text: Column, seed: Column, is_hex: Column) -> Column:
    """Replace each letter and digit with a pseudorandom one of the same alphabet and case."""

    def replace_char(char: Column, index: Column) -> Column:
        lowercase = F.lower(char)
        alphabet = F.when(is_hex & lowercase.rlike("[a-f]"), "abcdef")
        for pattern, letters in ALPHABETS:
            alphabet = alphabet.when(lowercase.rlike(pattern), letters)
        replacement = F.substr(
            alphabet, _hash_to_index(F.length(alphabet), seed, index) + 1, F.lit(1)
        )
        return F.coalesce(
            F.when(lowercase == char, replacement).otherwise(F.upper(replacement)), char
        )

    return F.array_join(F.transform(matches(text, "(?s)."), replace_char), "")


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return F.aggregate(
        F.transform(matches(F.reverse(digits), r"\d"), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _generate_card_number(value: Column, scrambled: Column) -> Column:
    """Generate a card number with the same network digit that passes the Luhn check only if the original does."""
    payload = F.concat(F.left(value, F.lit(1)), F.substr(scrambled, F.lit(3)))
    check_digit = F.pmod(
        _luhn_sum(value) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))


def _mod_97(iban: Column) -> Column:
    """Compute the ISO 13616 checksum: move the first four characters to the end and map A-Z to 10-35."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(matches(rotated, "."), F.lit(0), update_remainder)


def _generate_iban(value: Column, scrambled: Column) -> Column:
    """Generate an IBAN with the same country code and checksum validity as the original."""
    country = F.left(value, F.lit(2))
    account = F.substr(scrambled, F.lit(5))
    check_digits = (
        F.pmod(
            _mod_97(value) - _mod_97(F.concat(country, F.lit("02"), account)), F.lit(97)
        )
        + 2
    )
    return F.concat(country, F.lpad(check_digits.cast("string"), 2, "0"), account)


def _generate_street_address(value: Column, name: Column, seed: Column) -> Column:
    """Rename the street to `name` and generate a house number of the same length, preserving the street type."""
    min_number = F.pow(
        F.lit(10), F.length(F.regexp_extract(value, r"\d+", 0)) - 1
    ).cast("int")
    renumbered = F.regexp_replace(
        value,
        F.lit(r"\d+"),
        (min_number + _hash_to_index(9 * min_number, seed)).cast("string"),
    )
    return F.regexp_replace(renumbered, F.lit(STREET_NAME), name)


def _generate_ipv4(value: Column, seed: Column, attempt: Column) -> Column:
    """Generate an address that preserves each octet's digit count, or uses any octets after repeated collisions."""

    def generate_octet(original: Column, index: Column) -> Column:
        num_digits = F.when(
            attempt < _MAX_FORMAT_PRESERVING_ATTEMPTS // 2, F.length(original)
        ).otherwise(0)
        start = F.get(F.lit(_OCTET_LOWS), num_digits)
        end = F.get(F.lit(_OCTET_ENDS), num_digits)
        return start + _hash_to_index(end - start, seed, index)

    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


def _generate_name(
    kind: Column, value: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a capitalised, single-word name with the same script and gender as `value`."""

    def generate_stem(consonants: str, vowels: str) -> Column:
        def generate_syllable(index: Column) -> Column:
            return F.concat(
                _pick_by_hash(consonants, seed, index),
                _pick_by_hash(vowels, index, seed),
            )

        return F.initcap(
            F.array_join(
                F.transform(F.sequence(F.lit(1), attempt), generate_syllable), ""
            )
        )

    def matches_script(script: str) -> Column:
        return F.lit(True) if script == "Latin" else value.rlike(rf"^\p{{Is{script}}}")

    use_lexicon = attempt < _MAX_LEXICON_ATTEMPTS
    generated_stem = F.coalesce(
        *(
            F.when(matches_script(script), generate_stem(*phonemes[:2]))
            for script, phonemes in NAME_PHONEMES.items()
        )
    )
    given_name_cases = [
        F.when(
            (kind == f"{gender}_name") & matches_script(script),
            F.when(
                use_lexicon, _pick_by_hash(GIVEN_NAMES[script, gender], seed)
            ).otherwise(suffix),
        )
        for script, (_, _, suffixes) in NAME_PHONEMES.items()
        for gender, suffix in suffixes.items()
    ]
    surname_cases = [
        F.when(
            value.rlike(pattern),
            F.concat_ws(
                "",
                F.when(use_lexicon, _pick_by_hash(stems, seed)),
                _pick_by_hash(suffixes, seed, seed),
            ),
        )
        for pattern, stems, suffixes in SURNAME_STYLES
    ]
    return F.concat_ws(
        "",
        F.when(~use_lexicon, generated_stem),
        F.coalesce(*given_name_cases, *surname_cases),
    )


def _generate_han_name(value: Column, seed: Column) -> Column:
    """Generate a Chinese name of the same length as `value`, starting with a common surname."""

    def generate_char(index: Column) -> Column:
        return F.decode(
            F.unhex(
                F.hex(
                    _HAN_CODE_POINTS.start
                    + _hash_to_index(len(_HAN_CODE_POINTS), seed, index)
                )
            ),
            "UTF-16BE",
        )

    given_name = F.array_join(
        F.transform(F.sequence(F.lit(2), F.length(value)), generate_char), ""
    )
    return F.concat(_pick_by_hash(HAN_SURNAMES, seed), given_name)


def _keyed_hash(key: str, *parts: Column) -> Column:
    inner_hash = F.sha2(F.concat_ws("\0", F.lit(key), *parts), 256)
    return F.sha2(F.concat(F.lit(key), inner_hash), 256)


def _build_candidate_steps(key: str) -> list[dict[str, Column]]:
    """Build the ordered `withColumns` steps that derive a candidate `surrogate` from `(kind, value, attempt)`."""
    kind, value, attempt, seed, scrambled = map(
        F.col, ("kind", "value", "attempt", "seed", "scrambled")
    )
    padding = F.repeat(F.lit("0"), attempt + 1 - _MAX_FORMAT_PRESERVING_ATTEMPTS)
    scramble_input = (
        F.when(kind == "email", F.substring_index(value, "@", 1))
        .when(kind == "ipv4", "")
        .otherwise(value)
    )

    # Emails that share a domain get the same surrogate domain, with the TLD preserved.
    host, tld = (F.regexp_extract(value, r"(@.*)(\..*)", group) for group in (1, 2))
    domain = F.concat(_scramble(host, F.col("host_seed"), F.lit(False)), tld)
    surrogate = (
        F.when(kind.isin(*NAME_KINDS), F.col("name"))
        .when(kind == "street", _generate_street_address(value, F.col("name"), seed))
        .when(kind == "han_name", _generate_han_name(scrambled, seed))
        .when(kind == "iban", _generate_iban(value, scrambled))
        .when(kind == "email", F.concat(scrambled, domain))
        .when(kind == "card", _generate_card_number(value, scrambled))
        .when(kind == "ipv4", F.concat(scrambled, _generate_ipv4(value, seed, attempt)))
        .otherwise(scrambled)
    )
    seed_columns = {
        "seed": _keyed_hash(key, kind, value, attempt.cast("string")),
        "host_seed": F.when(kind == "email", _keyed_hash(key, host)),
        "hexadecimal": kind.isin("ipv6", "mac")
        | value.rlike(r"^\p{XDigit}{16,}+\W*+$"),
    }
    scrambled_expr = _scramble(
        F.concat(padding, scramble_input), seed, F.col("hexadecimal")
    )
    name_expr = F.when(
        kind.isin("street", *NAME_KINDS), _generate_name(kind, value, seed, attempt)
    )
    return [
        seed_columns,
        {"scrambled": scrambled_expr, "name": name_expr},
        {"surrogate": surrogate},
    ]


def build_surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """Return `(kind, value, surrogate)` for each row of a materialised table of distinct `(kind, value)`.

    Surrogates are unique within a kind and never equal the entity's own value. They also never equal
    another entity's value, except for given names, where the pool is small. On a collision, the entity
    with the smallest value keeps the surrogate and the others retry.
    """
    spark = entities.sparkSession
    steps = _build_candidate_steps(key)
    scratch_dir = new_scratch_path(spark, "surrogates")
    original_values = entities.filter(~F.col("kind").isin(*GIVEN_NAME_KINDS)).select(
        "kind", F.col("value").alias("surrogate")
    )
    pending = entities
    pending_count = entities.count()
    reserved = original_values
    paths = []
    for attempt in count():
        generated = pending.withColumn("attempt", F.lit(attempt))
        for step in steps:
            generated = generated.withColumns(step)
        candidates = prepare_join_side(generated.select("kind", "value", "surrogate"))
        accepted = (
            candidates.absent_from(reserved, ["kind", "surrogate"])
            .filter("surrogate != value")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        paths.append(f"{scratch_dir}/attempt-{attempt}")
        accepted = write_and_read(accepted, paths[-1])
        assignments = spark.read.schema(accepted.schema).parquet(*paths)
        pending_count -= accepted.count()
        if not pending_count:
            return assignments.select("kind", "value", "surrogate")
        pending = candidates.stored.drop("surrogate").join(
            accepted, ["kind", "value"], "left_anti"
        )
        reserved = original_values.unionByName(assignments.drop("value"))
