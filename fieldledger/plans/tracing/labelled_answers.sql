SELECT id, COLUMNS('(_id|^ethnicity|^house_hold_gender)(_label)?$') FROM labelled
