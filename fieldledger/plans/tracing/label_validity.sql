SELECT x.*, well_formed FROM xform_extracted x LEFT JOIN document d ON d.value_label = x.value_label
