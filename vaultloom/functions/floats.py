"""Format floating-point numbers as the shortest decimal string that round-trips.

Hash keys must be stable across JVM versions, but JVM float formatting is not. Java 17 prints ``2e23``
as ``1.9999999999999998E23`` and Java 21 as ``2.0E23``. Between 0.0001 and 1e16, the JVM's digits are
already the shortest and only need fixed-point notation. Outside that range, this module computes them.
"""

from __future__ import annotations


def format_float(value: str) -> str:
    """Return SQL that formats a double as a string: ``9.0``, ``1e-05``, ``1.5e+16``, ``nan``, ``-inf``."""
    magnitude = f"abs({value})"
    fixed_point = f"try_cast(try_cast({value} AS DECIMAL(38, 21)) AS STRING)"
    return f"""
        CASE WHEN {magnitude} = 0 OR {magnitude} >= 1e-3 AND {magnitude} < 1e7 THEN string({value})
             WHEN {magnitude} >= 1e-4 AND {magnitude} < 1e16 THEN regexp_replace({fixed_point}, '(?<![.])0+$', '')
             WHEN {magnitude} < double('inf') THEN IF({value} < 0, '-', '') || {_format_scientific(magnitude)}
             ELSE replace(replace(string({value}), 'Infinity', 'inf'), 'NaN', 'nan')
        END"""


def _format_scientific(size: str) -> str:
    """Return SQL that formats a positive number in scientific notation.

    The number is decomposed into ``_fraction * 10 ** _power`` and rounded to the fewest digits that round-trip.
    """
    # The ceiling matters for powers of two, whose gap to the next double is wider above than below.
    candidates = (
        *(f"bround(_fraction, {places})" for places in range(1, 17)),
        "ceil(_fraction, 16)",
    )
    round_trip_check = f"_each -> double(concat(_each, 'E', _power)) = {size}"
    digits = "trim(BOTH '0' FROM replace(string(_shortest), '.', ''))"
    return _let(
        _digits=_format_full_precision(size),
        _power="int(substring_index(_digits, 'E', -1)) + instr(_digits, '.') - 1",
        _fraction="CAST('0.' || regexp_replace(_digits, '[.]|E.*', '') AS DECIMAL(38, 37))",
        _shortest=f"""coalesce(
            get(filter(array({", ".join(candidates)}), {round_trip_check}), 0), bround(_fraction, 17))""",
        body=f"""regexp_replace({digits}, '^(.)(.+)', '$1.$2')
            || format_string('e%+03d', _power - int(_shortest < 1))""",
    )


def _format_full_precision(size: str) -> str:
    """Return SQL for a string like ``12.5E7``. Values in [1e16, 1e36) are expanded to exact integers."""
    scale = f"pow(2, greatest(floor(log2({size})) - 60, 0))"
    factors = (
        f"CAST(bigint({factor}) AS DECIMAL(19, 0))"
        for factor in (f"{size} / {scale}", scale)
    )
    return f"IF({size} >= 1e16 AND {size} < 1e36, concat({' * '.join(factors)}, '.E0'), string({size}))"


def _let(body: str, **bindings: str) -> str:
    """Bind intermediate SQL values to names, in order, for use in ``body``.

    Lambdas are evaluated only when reached and add no generated code. Inlining this rarely used
    path would make the whole-stage codegen method too large for the JVM to compile.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
