"""DataFrame-to-DataFrame steps: the sales transform, quality checks, payload decoding,
analytics, audits, approximations and sessions."""
