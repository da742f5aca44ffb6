"""Next year's student cohort, built from intent-to-return responses and new registrations."""
