"""Column functions (cleaning rules) and distribution tails."""
