"""End-to-end review runs built from the operators."""
