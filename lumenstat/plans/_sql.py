"""SQL fragments used by the reference SQL of the jobs.

The reference SQL runs on an engine without error or incomplete-beta
functions, so tail probabilities are written as Simpson's rule over the
density (2,000 intervals), which agrees with the closed forms to about 1e-12.
"""

from __future__ import annotations

_N = 2000


def _simpson(upper: str, density: str) -> str:
    """Integral of ``density`` (a lambda body in ``x``) from 0 to ``upper``."""
    x = f"(({upper}) * i / {_N})"
    weight = f"(CASE WHEN i = 0 OR i = {_N} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END)"
    body = density.replace("{x}", x)
    return (f"(list_sum(list_transform(range(0, {_N + 1}), lambda i: {weight} * {body}))"
            f" * ({upper}) / {_N} / 3)")


def normal_upper_sql(z: str) -> str:
    """P(Z >= z) for a standard normal Z."""
    dens = "exp(-pow({x}, 2) / 2) / sqrt(2 * pi())"
    return f"(0.5 - sign({z}) * {_simpson(f'abs({z})', dens)})"


def normal_two_sided_sql(z: str) -> str:
    """P(|Z| >= |z|)."""
    dens = "exp(-pow({x}, 2) / 2) / sqrt(2 * pi())"
    return f"(1 - 2 * {_simpson(f'abs({z})', dens)})"


def t_upper_sql(t: str, dof: str) -> str:
    """P(T >= t) for Student's t with ``dof`` degrees of freedom."""
    const = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt({dof} * pi())"
    dens = f"{const} * pow(1 + pow({{x}}, 2) / ({dof}), -(({dof}) + 1) / 2)"
    return f"(0.5 - sign({t}) * {_simpson(f'abs({t})', dens)})"


def t_two_sided_sql(t: str, dof: str) -> str:
    """P(|T| >= |t|)."""
    const = f"exp(lgamma(({dof} + 1) / 2) - lgamma({dof} / 2)) / sqrt({dof} * pi())"
    dens = f"{const} * pow(1 + pow({{x}}, 2) / ({dof}), -(({dof}) + 1) / 2)"
    return f"(1 - 2 * {_simpson(f'abs({t})', dens)})"


def chi2_upper_even_sql(x: str, dof: str) -> str:
    """Upper tail of a chi-square with an even number of degrees of freedom."""
    return (f"(exp(-({x}) / 2) * list_sum(list_transform(range(CAST(({dof}) / 2 AS BIGINT)), "
            f"lambda i: pow(({x}) / 2, i) / gamma(i + 1))))")


def chi2_upper_1_sql(x: str) -> str:
    """Upper tail of a chi-square with one degree of freedom: P(|Z| >= sqrt(x))."""
    return normal_two_sided_sql(f"sqrt({x})")


def join_audit_sql(left: str, right: str, key: str) -> str:
    """How ``left`` and ``right`` match on ``key``, without building the join."""
    return f"""
WITH l AS (SELECT {key} AS k, count(*) AS n FROM {left} WHERE {key} IS NOT NULL GROUP BY 1),
r AS (SELECT {key} AS k, count(*) AS n FROM {right} WHERE {key} IS NOT NULL GROUP BY 1),
j AS (SELECT l.n AS ln, r.n AS rn FROM l FULL JOIN r ON l.k = r.k)
SELECT (SELECT count(*) FROM {left}) AS left_rows, (SELECT count(*) FROM {right}) AS right_rows,
       count(ln) AS left_keys, count(rn) AS right_keys,
       count(*) FILTER (WHERE ln IS NOT NULL AND rn IS NOT NULL) AS matched_keys,
       count(*) FILTER (WHERE rn IS NULL) AS left_only_keys, count(*) FILTER (WHERE ln IS NULL) AS right_only_keys,
       (SELECT count(*) FROM {left} WHERE {key} IS NULL) AS left_null_rows,
       (SELECT count(*) FROM {right} WHERE {key} IS NULL) AS right_null_rows,
       CAST(coalesce(max(ln), 0) AS BIGINT) AS max_left_per_key, CAST(coalesce(max(rn), 0) AS BIGINT) AS max_right_per_key,
       CAST(coalesce(sum(ln * rn), 0) AS BIGINT) AS inner_rows
FROM j
"""


def chi2_upper_sql(x: str, dof: str) -> str:
    """Upper tail of a chi-square with ``dof`` >= 1 degrees of freedom.

    With x = u^2 the density becomes smooth in u, so Simpson's rule over
    [0, sqrt(x)] is accurate for every number of degrees of freedom."""
    k = f"({dof})"
    const = f"(2 / (pow(2, {k} / 2) * gamma({k} / 2)))"
    dens = f"{const} * pow({{x}}, {k} - 1) * exp(-pow({{x}}, 2) / 2)"
    return f"(1 - {_simpson(f'sqrt({x})', dens)})"
