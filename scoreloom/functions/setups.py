"""Normalize and fingerprint generation setups so that comparisons ignore cosmetic differences."""

from scoreloom.functions import text
from scoreloom.functions.sql import Sql, names_where, struct


def round_significant_digits(number: Sql) -> Sql:
    """Round to 8 significant digits to remove floating-point noise."""
    # Fast path: string formatting is slow, and most reported numbers need no rounding.
    is_rounded = f"abs({number}) < 1e4 AND rint({number} * 1e4) / 1e4 = {number}"
    return f"IF({is_rounded}, {number} + 0d, try_cast(format_string('%.7e', {number}) AS double))"


def normalize_prompt(prompt: Sql) -> Sql:
    """Convert to Unix line endings and strip leading and trailing whitespace."""
    return text.strip(rf"replace(replace({prompt}, '\r\n', '\n'), '\r', '\n')")


def canonicalize_agent_config(config: Sql) -> Sql:
    """Serialize an agent configuration to canonical JSON with sorted map entries."""
    tool = struct(
        name="tool.name",
        description="tool.description",
        parameters="sort_array(map_entries(tool.parameters))",
    )
    canonical_config = struct(
        tools=f"transform({config}.available_tools, tool -> IF(tool IS NULL, NULL, {tool}))",
        details=f"sort_array(map_entries({config}.additional_details))",
    )
    return f"IF({config} IS NULL, NULL, to_json({canonical_config}))"


# Normalized expressions for the fields that determine run comparability, in reporting order.
SETUP_FIELDS: dict[str, Sql] = {
    "temperature": round_significant_digits("temperature"),
    "top_p": round_significant_digits("top_p"),
    "top_k": round_significant_digits("top_k"),
    "max_tokens": "max_tokens",
    "prompt_template": normalize_prompt("prompt_template"),
    "reasoning": "reasoning",
    "agentic_eval_config": canonicalize_agent_config("agentic_eval_config"),
}


def setup_fingerprints() -> Sql:
    """Build a struct with a 64-bit hash of each normalized setup field; nulls hash to 0.

    Comparing setups by these 56 bytes avoids shuffling long prompts.
    """
    field_hashes = {
        name: f"IF({name} IS NULL, 0L, xxhash64({value}))"
        for name, value in SETUP_FIELDS.items()
    }
    return struct(**field_hashes)


def variant_key(setup: Sql) -> Sql:
    """Hash a struct of fingerprints into a 16-digit hex key."""
    return f"lower(lpad(hex(xxhash64({setup})), 16, '0'))"


def differing_fields(setup: Sql) -> Sql:
    """Aggregate function: return the names of setup fields with more than one distinct value."""
    return names_where(
        {name: f"min({setup}.{name}) <> max({setup}.{name})" for name in SETUP_FIELDS}
    )
