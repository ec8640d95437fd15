"""Activity reports on distributed inputs, attendance list sizes and edit history."""
