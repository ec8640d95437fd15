"""Distinct counts of people reached by the programme. Summing the activity report would double count them."""
