"""Models for imputing missing registration data and planning follow-up."""
