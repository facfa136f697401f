"""Regex rules that the secret scan uses to detect credentials."""

from __future__ import annotations

import hashlib
from typing import NamedTuple


class SecretRule(NamedTuple):
    """A Java regex whose capture ``group`` is the secret. It must not match the empty string.

    The group must end the match; use a lookahead for trailing context. Matches are leftmost and
    non-overlapping, and those whose secret is shorter than ``min_length`` characters are then
    dropped. A finding spans the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A fingerprint of the rule, so that any edit to it triggers a rescan."""
        return (
            f"{self.kind}@{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"
        )


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Possessive quantifiers keep matching linear and avoid a Java stack overflow on long keys.
_KEY_LABEL = r"[A-Z ]*PRIVATE KEY-----"
_COMPLETE_KEY_BODY = rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
# If a key has no END line, match through its encryption headers and Base64 lines.
_TRUNCATED_KEY_BODY = (
    r"(?:(?:\s|\\[rn])*+(?:(?:Proc-Type|DEK-Info): [\w,-]++"
    r"""|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?![^\r\n\\"'])))*+"""
)

# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/:@]{3,}+)(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
