"""Model-based and rule-based filters for selecting training documents."""
