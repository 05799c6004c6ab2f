"""Statistical tests for whether a token was drawn uniformly at random from an encoding's alphabet."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.functions.arrays import let
from tallywatch.llm.tails import chi_squared_tail, normal_tail

# Character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "_-"),
}
_CHAR_CLASS_RUN_PATTERN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def infer_encoding(token: Column) -> Column:
    """Return the name of the encoding with the smallest alphabet that covers ``token``, or null if none does."""
    matches = (
        F.when(token.rlike(f"^[{''.join(classes)}]+$"), name)
        for name, classes in ENCODINGS.items()
    )
    return F.coalesce(*matches)


def battery_p_value(token: Column, encoding: Column) -> Column:
    """Return the Bonferroni-corrected minimum p-value of the uniformity, runs and serial correlation tests."""
    p_values = [
        test(token, encoding)
        for test in (uniformity_p_value, runs_p_value, serial_p_value)
    ]
    return F.least(len(p_values) * F.least(*p_values), F.lit(1.0))


def uniformity_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on the character counts.

    Tokens are short relative to their alphabets, so the statistic is compared with a shifted and scaled
    chi-squared distribution that matches its exact mean, variance and skewness.
    """
    n = F.length(token).cast("double")
    alphabet_size = F.length(_alphabet(encoding))
    counts = F.transform(
        F.array_distinct(F.split(token, "")),
        lambda char: n - F.length(F.replace(token, char)),
    )
    statistic = (
        alphabet_size
        / n
        * F.aggregate(counts, F.lit(0.0), lambda total, count: total + count * count)
        - n
    )
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    dof = 2 * variance * (n / (alphabet_size + 2 * n - 6)) ** 2
    return let(
        dof,
        lambda k: chi_squared_tail(
            k + (statistic - alphabet_size + 1) * F.sqrt(2 * k / variance), k
        ),
    )


def runs_p_value(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the number of runs of digits, uppercase, lowercase and other characters."""
    n_pairs = F.length(token) - 1
    p_same_two = _same_class_probability(encoding, 2)
    p_same_three = _same_class_probability(encoding, 3)
    deviation = (
        F.regexp_count(token, F.lit(_CHAR_CLASS_RUN_PATTERN))
        - 1
        - n_pairs * (1 - p_same_two)
    )
    variance = n_pairs * p_same_two * (1 - p_same_two) + 2 * (n_pairs - 1) * (
        p_same_three - p_same_two**2
    )
    return 2 * normal_tail(
        F.greatest(F.abs(deviation) - 0.5, F.lit(0.0)) / F.sqrt(variance)
    )


def serial_p_value(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of the characters' alphabet positions."""

    def compute_z_score(alphabet: Column) -> Column:
        def sum_lag_products(values: Column) -> Column:
            products = F.transform(
                values, lambda value, index: value * F.get(values, index + 1)
            )
            return F.aggregate(
                F.array_compact(products),
                F.lit(0.0),
                lambda total, product: total + product,
            )

        alphabet_size = F.length(alphabet)
        centred = F.transform(
            F.split(token, ""),
            lambda char: F.instr(alphabet, char) - (alphabet_size + 1) / 2,
        )
        return (
            let(centred, sum_lag_products)
            / ((alphabet_size * alphabet_size - 1) / 12)
            / F.sqrt(F.length(token) - 1)
        )

    return 2 * normal_tail(F.abs(let(_alphabet(encoding), compute_z_score)))


def _alphabet(encoding: Column) -> Column:
    return _lookup_by_encoding(
        encoding, ["".join(classes) for classes in ENCODINGS.values()]
    )


def _same_class_probability(encoding: Column, n: int) -> Column:
    """Return the probability that ``n`` random characters all belong to the same character class."""
    class_sizes = [list(map(len, classes)) for classes in ENCODINGS.values()]
    return _lookup_by_encoding(
        encoding,
        [sum((size / sum(sizes)) ** n for size in sizes) for sizes in class_sizes],
    )


def _lookup_by_encoding(encoding: Column, values: list) -> Column:
    return F.map_from_arrays(F.lit(list(ENCODINGS)), F.lit(values))[encoding]
