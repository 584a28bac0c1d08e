"""PII detection and redaction using regex candidates scored by gradient-boosted trees.

Strict rules (`rules`) match email addresses, IP addresses, card numbers and phone numbers.
High-recall patterns (`candidates`) generate many more spans, which may overlap. Boosted trees
(`boosting`) score each on format and context, and calibrated thresholds select the spans to redact
(`detector`). Text is scanned using only built-in DataFrame functions and is never shuffled.
"""
