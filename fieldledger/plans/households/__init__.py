"""Reports on household responses to the registration form."""
