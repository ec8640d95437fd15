SELECT id, ethnicity FROM person WHERE is_ethnic
