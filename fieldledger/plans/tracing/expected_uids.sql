SELECT DISTINCT id, CAST(id AS VARCHAR) AS member_uid FROM beneficiary
