"""Browser and operating system from a user-agent text, by fixed ordered rules.

Tokens are case-sensitive and the first rule that matches wins; a version
``v`` is the longest run of digits and dots right after its token.  Browser
rules, in order: ``Edg/v`` or ``Edge/v`` is Edge; ``MSIE v`` is IE;
``Trident/`` with ``rv:v`` is IE; ``Firefox/v``; ``Chrome/v``; ``Safari/`` is
Safari with the version after ``Version/`` (or none); otherwise ``unknown``.
OS rules, in order: ``Windows NT x`` (named by its NT version), ``Android n``,
``iPhone OS a_`` or ``CPU OS a_`` (iOS), ``Mac OS X``, ``Linux``; otherwise
``unknown``.  As in the source data model, ``os_name`` is the family and
``os_version`` the named release (``Windows`` / ``Windows XP``).  A null or
empty agent gives four nulls.

Everything is built from ``rlike``/``regexp_extract``, so it runs inside
whole-stage code generation on each row; no join or shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_V = r"([0-9.]+)"

# Windows NT kernel versions and the release names they stand for.
WINDOWS_RELEASES = {"5.1": "Windows XP", "6.1": "Windows 7", "6.3": "Windows 8.1", "10.0": "Windows 10"}


def _has(ua: Column, pattern: str) -> Column:
    return ua.rlike(pattern)


def _ver(ua: Column, pattern: str) -> Column:
    return F.regexp_extract(ua, pattern, 1)


def browser(ua: Column) -> tuple[Column, Column]:
    """(browser_name, browser_version) columns."""
    edg, edge = r"Edg/" + _V, r"Edge/" + _V
    msie, rv, ff, chrome = r"MSIE " + _V, r"rv:" + _V, r"Firefox/" + _V, r"Chrome/" + _V
    safari_ver = r"Version/" + _V
    trident = _has(ua, r"Trident/") & _has(ua, rv)
    name = (
        F.when(_has(ua, edg) | _has(ua, edge), F.lit("Edge"))
        .when(_has(ua, msie) | trident, F.lit("IE"))
        .when(_has(ua, ff), F.lit("Firefox"))
        .when(_has(ua, chrome), F.lit("Chrome"))
        .when(_has(ua, r"Safari/"), F.lit("Safari"))
        .otherwise(F.lit("unknown"))
    )
    version = (
        F.when(_has(ua, edg), _ver(ua, edg))
        .when(_has(ua, edge), _ver(ua, edge))
        .when(_has(ua, msie), _ver(ua, msie))
        .when(trident, _ver(ua, rv))
        .when(_has(ua, ff), _ver(ua, ff))
        .when(_has(ua, chrome), _ver(ua, chrome))
        .when(_has(ua, r"Safari/") & _has(ua, safari_ver), _ver(ua, safari_ver))
    )
    empty = ua.isNull() | (ua == "")
    return F.when(~empty, name), F.when(~empty, version)


def operating_system(ua: Column) -> tuple[Column, Column]:
    """(os_name, os_version) columns."""
    nt, android, ios = r"Windows NT " + _V, r"Android " + _V, r"(?:iPhone OS|CPU OS) ([0-9]+)_"
    nt_ver = _ver(ua, nt)
    win_release = F.lit("Windows")
    for kernel, release in reversed(list(WINDOWS_RELEASES.items())):
        win_release = F.when(nt_ver == kernel, F.lit(release)).otherwise(win_release)
    name = (
        F.when(_has(ua, nt), F.lit("Windows"))
        .when(_has(ua, android), F.lit("Android"))
        .when(_has(ua, ios), F.lit("iOS"))
        .when(_has(ua, r"Mac OS X"), F.lit("macOS"))
        .when(_has(ua, r"Linux"), F.lit("Linux"))
        .otherwise(F.lit("unknown"))
    )
    version = (
        F.when(_has(ua, nt), win_release)
        .when(_has(ua, android), F.concat(F.lit("Android "), _ver(ua, android)))
        .when(_has(ua, ios), F.concat(F.lit("iOS "), _ver(ua, ios)))
        .when(_has(ua, r"Mac OS X"), F.lit("Mac OS X"))
        .when(_has(ua, r"Linux"), F.lit("Linux"))
        .otherwise(F.lit("unknown"))
    )
    empty = ua.isNull() | (ua == "")
    return F.when(~empty, name), F.when(~empty, version)


def user_agent_columns(ua: Column) -> dict[str, Column]:
    """The four derived columns by name."""
    b_name, b_ver = browser(ua)
    o_name, o_ver = operating_system(ua)
    return {"browser_name": b_name, "browser_version": b_ver, "os_name": o_name, "os_version": o_ver}
