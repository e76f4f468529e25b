"""User-agent expressions.

Two layers, both plain Spark expressions:

- the project's own app families (app wrapper, web wrapper and legacy app),
  read token by token from the agent split on single spaces;
- a general classifier of browsers, robots, devices and operating systems by
  ordered regular-expression rules.

:func:`resolve_agent` overlays the family fields on the general ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Family patterns of the project's own agents, tried in this order
# (case-sensitive): app wrappers, the web wrapper package, legacy apps.
APP_PATTERN = r"(?s)^demo-.*-wrapper"
WEB_WRAPPER_MARK = "com.example.webwrapper"
LEGACY_APP_PATTERN = r"(?s)Demo.*App"
# App-wrapper name whose OS fields come from the second token.
ANDROID_APP_NAME = "demo-android-wrapper"
# A field value that means "unknown".
UNKNOWN_MARK = "??"

FAMILY_FIELDS = (
    "agent_name",
    "agent_version",
    "agent_name_version",
    "agent_name_version_major",
    "operating_system_name",
    "operating_system_version",
    "operating_system_version_major",
)

AGENT_FIELDS = (
    "agent_class",
    "agent_name",
    "agent_name_version",
    "agent_name_version_major",
    "agent_version",
    "agent_version_major",
    "device_brand",
    "device_class",
    "device_name",
    "device_version",
    "operating_system_class",
    "operating_system_name",
    "operating_system_version",
    "operating_system_version_major",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def agent_family(ua: Column | str) -> Column:
    """'app', 'web_wrapper', 'legacy_app' or 'other' (NULL and empty agents included)."""
    ua = _col(ua)
    return (
        F.when(ua.rlike(APP_PATTERN), F.lit("app"))
        .when(F.instr(ua, WEB_WRAPPER_MARK) > 0, F.lit("web_wrapper"))
        .when(ua.rlike(LEGACY_APP_PATTERN), F.lit("legacy_app"))
        .otherwise(F.lit("other"))
    )


def _tokens(ua: Column) -> Column:
    # Split on single spaces; trailing empty tokens are dropped.
    return F.split(F.regexp_replace(ua, " +$", ""), " ", -1)


def _unknown(c: Column) -> Column:
    return F.when(c == UNKNOWN_MARK, F.lit("Unknown")).otherwise(c)


def _family_values(ua: Column, fam: Column, t: Column) -> tuple[Column, dict[str, Column]]:
    """(enough tokens, field values) from the agent, its family and its tokens."""
    n = F.size(t)
    t0 = F.get(t, 0)
    last = F.element_at(t, -1)

    common_name = F.lower(F.substring_index(t0, "/", 1))
    common_version = F.substring_index(F.substring_index(t0, "/", -1), "(", 1)
    android = t0.startswith(ANDROID_APP_NAME)
    app_os_name = F.when(android, F.substring_index(F.substring_index(F.get(t, 1), "(", -1), ";", 1)).otherwise(
        F.substring_index(last, "/", 1)
    )
    app_os_version = F.when(android, F.substring_index(last, ")", 1)).otherwise(
        F.substring_index(F.substring_index(last, "/", -1), ")", 1)
    )
    web_os_name = F.get(t, 3)
    web_os_version = F.substring_index(F.get(t, 5), ";", 1)

    legacy_os_raw = F.substring_index(F.get(t, 6), "/", 1)
    legacy_os_name = (
        F.when(F.lower(legacy_os_raw) == "ios", F.lit("iOS"))
        .when(F.lower(legacy_os_raw) == "android", F.lit("Android"))
        .otherwise(legacy_os_raw)
    )
    legacy_os_version = F.substring_index(F.get(t, 6), "/", -1)
    legacy_version = F.substring_index(F.get(t, 9), "/", -1)
    legacy_name = F.substring_index(F.get(t, 10), "/", -1)

    enough = (
        F.when(fam == "app", F.when(android, n >= 2).otherwise(n >= 1))
        .when(fam == "web_wrapper", n >= 6)
        .when(fam == "legacy_app", n >= 11)
        .otherwise(F.lit(False))
    )
    name = F.when(fam == "legacy_app", legacy_name).otherwise(common_name)
    version = F.when(fam == "legacy_app", legacy_version).otherwise(common_version)
    os_name = F.when(fam == "app", app_os_name).when(fam == "web_wrapper", web_os_name).otherwise(legacy_os_name)
    os_version = (
        F.when(fam == "app", app_os_version).when(fam == "web_wrapper", web_os_version).otherwise(legacy_os_version)
    )
    name_version = F.concat_ws(" ", name, version)
    return enough, {
        "agent_name": name,
        "agent_version": version,
        "agent_name_version": name_version,
        "agent_name_version_major": name_version,
        "operating_system_name": os_name,
        "operating_system_version": os_version,
        "operating_system_version_major": F.when(fam == "legacy_app", os_version),
    }


def family_fields(ua: Column | str) -> Column:
    """Struct of ``family`` and the :data:`FAMILY_FIELDS` read from the project's own agent shapes.

    Every field is NULL for 'other' agents and when the agent has too few
    tokens for its family (two for Android app wrappers, six for the web
    wrapper, eleven for legacy apps).  For wide tables prefer
    :func:`with_family_fields`, which computes the family and tokens once.
    """
    ua = _col(ua)
    fam = agent_family(ua)
    enough, values = _family_values(ua, fam, _tokens(ua))
    return F.struct(fam.alias("family"), *[F.when(enough, _unknown(values[f])).alias(f) for f in FAMILY_FIELDS])


def with_family_fields(df: DataFrame, ua_col: str = "user_agent", prefix: str = "") -> DataFrame:
    """Add ``family`` and the :data:`FAMILY_FIELDS` columns (named with ``prefix``).

    The family and the token array are projected once as columns, so each
    field is a small expression over them.
    """
    staged = df.withColumns({"_family": agent_family(F.col(ua_col)), "_tokens": _tokens(F.col(ua_col))})
    enough, values = _family_values(F.col(ua_col), F.col("_family"), F.col("_tokens"))
    staged = staged.withColumn("_enough", enough)
    out = staged.withColumns(
        {f"{prefix}{f}": F.when(F.col("_enough"), _unknown(values[f])) for f in FAMILY_FIELDS}
    )
    return out.withColumnRenamed("_family", f"{prefix}family").drop("_tokens", "_enough")


#: An Apple device and its hardware version, as in 'iPhone12,4'.
APPLE_DEVICE = r"(iPhone|iPad|iPod)([0-9]+,[0-9]+)"


def _major(version: Column) -> Column:
    return F.when(version.isNotNull() & (version != "Unknown"), F.substring_index(version, ".", 1)).otherwise(version)


def _first(ua: Column, rules: list[tuple[str, Column]], default: Column) -> Column:
    out = default
    for pattern, value in reversed(rules):
        out = F.when(ua.rlike(pattern), value).otherwise(out)
    return out


def classify_agent(ua: Column | str) -> Column:
    """General agent, device and operating-system fields by ordered rules (first match wins).

    Robots are recognised by 'bot', 'crawler' or 'spider' in the agent; browsers
    by their product tokens (Edge before Chrome before Safari, since each later
    one is also named by the earlier kinds of agent); devices and systems by
    the platform comment.  Anything unrecognised is 'Unknown'; an empty or NULL
    agent gives NULL in every field.
    """
    ua = _col(ua)
    unknown = F.lit("Unknown")

    def grab(pattern: str, group: int = 1) -> Column:
        return F.nullif(F.regexp_extract(ua, pattern, group), F.lit(""))

    robot = r"(?i)(bot|crawler|spider)\b"
    bot_name = F.coalesce(grab(r"([A-Za-z][A-Za-z0-9_-]*(?i:bot|crawler|spider))/"), grab(r"([A-Za-z][A-Za-z0-9_-]*(?i:bot|crawler|spider))"))
    bot_version = grab(r"(?i:bot|crawler|spider)/([0-9][0-9.]*)")
    name = _first(
        ua,
        [
            (robot, bot_name),
            (r"Edg/[0-9]", F.lit("Edge")),
            (r"(Chrome|CriOS)/[0-9]", F.lit("Chrome")),
            (r"Firefox/[0-9]", F.lit("Firefox")),
            (r"Version/[0-9][0-9.]*.*Safari/", F.lit("Safari")),
            (r"^Mozilla/", F.lit("Mozilla")),
        ],
        unknown,
    )
    version = _first(
        ua,
        [
            (robot, F.coalesce(bot_version, unknown)),
            (r"Edg/[0-9]", grab(r"Edg/([0-9][0-9.]*)")),
            (r"(Chrome|CriOS)/[0-9]", grab(r"(?:Chrome|CriOS)/([0-9][0-9.]*)")),
            (r"Firefox/[0-9]", grab(r"Firefox/([0-9][0-9.]*)")),
            (r"Version/[0-9][0-9.]*.*Safari/", grab(r"Version/([0-9][0-9.]*)")),
        ],
        unknown,
    )
    agent_class = _first(
        ua,
        [
            (robot, F.lit("Robot")),
            (APP_PATTERN, F.lit("Mobile App")),
            (r"com\.example\.webwrapper", F.lit("Mobile App")),
            (LEGACY_APP_PATTERN, F.lit("Mobile App")),
            (r"(Edg|Chrome|CriOS|Firefox)/[0-9]|Version/[0-9][0-9.]*.*Safari/", F.lit("Browser")),
        ],
        unknown,
    )

    # "Android 10; MODEL", "Android; BRAND/MODEL (network); OS 10" or "App; U; MODEL; language) Android/10".
    android_model = F.trim(F.coalesce(grab(r"Android [0-9][0-9.]*; ([^;)]+)"), grab(r"\(Android; ([^;()]+)"),
                                      grab(r"; U; ([^;)]+); [A-Za-z-]+\) Android/")))
    android_brand = grab(r"\(Android; ([^;()/]+)/")
    device_class = _first(
        ua,
        [
            (robot, F.lit("Robot")),
            (r"iPad", F.lit("Tablet")),
            (r"iPhone|iPod", F.lit("Phone")),
            (r"Android.*Mobile", F.lit("Phone")),
            (r"Android.*(?i:tablet)", F.lit("Tablet")),
            (r"Android", unknown),  # app agents don't say which
            (r"Macintosh|Windows NT|X11", F.lit("Desktop")),
        ],
        unknown,
    )
    device_brand = _first(ua, [(robot, unknown), (r"iPad|iPhone|iPod|Macintosh", F.lit("Apple")),
                               (r"Android", F.coalesce(android_brand, unknown))], unknown)
    device_name = _first(
        ua,
        [
            (robot, F.lit("Robot")),
            (r"iPad", F.lit("Apple iPad")),
            (r"iPhone", F.lit("Apple iPhone")),
            (r"iPod", F.lit("Apple iPod")),
            (r"Macintosh", F.lit("Apple Macintosh")),
            (r"Android", F.coalesce(android_model, unknown)),
            (r"Windows NT|X11", F.lit("Desktop")),
        ],
        unknown,
    )
    os_class = _first(
        ua,
        [
            (robot, F.lit("Cloud")),
            (r"iPhone|iPad|iPod|Android|iOS", F.lit("Mobile")),
            (r"Windows NT|Macintosh|X11|Linux", F.lit("Desktop")),
        ],
        unknown,
    )
    os_name = _first(
        ua,
        [
            (robot, F.lit("Cloud")),
            (r"(iPhone|CPU) OS [0-9]", F.lit("iOS")),
            (r"Android", F.lit("Android")),
            (r"Windows NT", F.lit("Windows NT")),
            (r"Mac OS X", F.lit("Mac OS")),
            (r"Linux", F.lit("Linux")),
        ],
        unknown,
    )
    os_version = _first(
        ua,
        [
            (robot, unknown),
            (r"(iPhone|CPU) OS [0-9]", F.regexp_replace(grab(r"(?:iPhone|CPU) OS ([0-9_]+)"), "_", ".")),
            (r"Android [0-9]", grab(r"Android ([0-9][0-9.]*)")),
            (r"Windows NT [0-9]", grab(r"Windows NT ([0-9][0-9.]*)")),
            (r"Mac OS X [0-9]", F.regexp_replace(grab(r"Mac OS X ([0-9_.]+)"), "_", ".")),
        ],
        unknown,
    )
    version = F.coalesce(version, unknown)
    os_version = F.coalesce(os_version, unknown)
    values = {
        "agent_class": agent_class,
        "agent_name": name,
        "agent_name_version": F.concat_ws(" ", name, version),
        "agent_name_version_major": F.concat_ws(" ", name, _major(version)),
        "agent_version": version,
        "agent_version_major": _major(version),
        "device_brand": device_brand,
        "device_class": device_class,
        "device_name": device_name,
        "device_version": F.coalesce(grab(APPLE_DEVICE, 2), unknown),
        "operating_system_class": os_class,
        "operating_system_name": os_name,
        "operating_system_version": os_version,
        "operating_system_version_major": _major(os_version),
    }
    present = ua.isNotNull() & (ua != "")
    return F.struct(*[F.when(present, values[f]).alias(f) for f in AGENT_FIELDS])


def resolve_agent(ua: Column | str) -> Column:
    """The fourteen agent fields: general classification, overlaid by the app-family
    fields where the agent is one of the project's own apps and has enough tokens.
    For tables prefer :func:`with_resolved_agent`."""
    ua = _col(ua)
    general = classify_agent(ua)
    fam = family_fields(ua)
    overlaid = []
    for f in AGENT_FIELDS:
        if f in FAMILY_FIELDS:
            overlaid.append(F.coalesce(fam[f], general[f]).alias(f))
        else:
            overlaid.append(general[f].alias(f))
    return F.struct(*overlaid)


def with_resolved_agent(df: DataFrame, ua_col: str = "user_agent") -> DataFrame:
    """Add the fourteen agent columns: the general classification in one projection, the
    family fields in a staged one, and a final overlay that prefers family values."""
    general = df.withColumn("_general", classify_agent(F.col(ua_col)))
    fams = with_family_fields(general, ua_col, prefix="_fam_")
    cols = {}
    for f in AGENT_FIELDS:
        g = F.col(f"_general.{f}")
        cols[f] = F.coalesce(F.col(f"_fam_{f}"), g) if f in FAMILY_FIELDS else g
    extra = ["_general", "_fam_family", *[f"_fam_{f}" for f in FAMILY_FIELDS]]
    return fams.withColumns(cols).drop(*extra)
