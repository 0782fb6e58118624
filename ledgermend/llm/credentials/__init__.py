"""Secret detection and redaction using regex patterns, plus a trained tagger for what they miss."""

from ledgermend.llm.credentials.examples import planted_examples
from ledgermend.llm.credentials.scan import PATTERN_KINDS, find_secrets, redact_secrets
from ledgermend.llm.credentials.tagger import Example, SecretTagger

__all__ = [
    "PATTERN_KINDS",
    "Example",
    "SecretTagger",
    "find_secrets",
    "planted_examples",
    "redact_secrets",
]
