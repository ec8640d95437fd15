SELECT id AS total_members, if(is_male, id, NULL) AS male_members, if(is_female, id, NULL) AS female_members,
       if(is_youth, id, NULL) AS youth_members, if(is_women_headed, id, NULL) AS women_headed_households,
       if(is_ethnic, id, NULL) AS ethnic_members
FROM person
