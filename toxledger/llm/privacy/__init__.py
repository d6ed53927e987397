"""Format-preserving pseudonymization of personal data (PII)."""
