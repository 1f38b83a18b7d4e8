"""Column builders shared by the operators (dates, growth ratios, JSON access, errors)."""
