"""The cyber versus non-cyber classifier: features, split, fitting, scoring and evaluation."""
