"""Translations of a synthetic short story, keyed by language and script."""

STORIES_BY_LANGUAGE = {
    "fi/latin": """Aamulla joen yllä leijui sankka sumu, eivätkä kalastajat uskaltaneet pitkään aikaan lähteä kotoaan.
Kun aurinko nousi korkeammalle, he laskivat veneet vesille ja soutivat hitaasti kohti vastarantaa. Vanha mies kertoi
pojanpojalleen, kuinka täällä oli ennen mylly ja koko kylä kokoontui iltaisin yhteen. Poika kuunteli tarkasti, vaikka
osasi tarinan jo melkein ulkoa.""",
    "pl/latin": """Rano nad rzeką wisiała gęsta mgła i rybacy długo nie mogli się zdecydować, żeby wyjść z domu. Kiedy
słońce wzeszło wyżej, spuścili łodzie na wodę i powoli popłynęli ku drugiemu brzegowi. Starzec opowiadał wnukowi, że
dawniej działał tu młyn, a wieczorami zbierała się cała wieś. Chłopiec słuchał uważnie, choć znał tę historię.""",
    "tr/latin": """Sabah nehrin üzerinde yoğun bir sis vardı ve balıkçılar uzun süre evden çıkmaya cesaret edemedi.
Güneş yükselince kayıkları suya indirip yavaşça karşı kıyıya doğru kürek çektiler. Yaşlı adam torununa eskiden burada
bir değirmenin çalıştığını ve akşamları bütün köyün toplandığını anlattı. Çocuk bu hikâyeyi neredeyse ezbere bildiği
halde dikkatle dinledi.""",
    "vi/latin": """Buổi sáng, sương mù dày đặc bao phủ dòng sông và những người đánh cá chần chừ mãi không dám ra khỏi
nhà. Khi mặt trời lên cao, họ hạ thuyền xuống nước rồi chậm rãi chèo sang bờ bên kia. Ông lão kể cho cháu nghe rằng
ngày xưa ở đây có một cối xay, và mỗi tối cả làng lại tụ họp.""",
    "uk/cyrillic": """Уранці над річкою стояв густий туман, і рибалки довго не наважувалися вийти з дому. Коли сонце
піднялося вище, вони спустили човни на воду й повільно попливли до далекого берега. Старий розповідав онукові, як колись
тут працював млин, а вечорами збиралося все село. Хлопчик слухав уважно, хоча знав цю історію майже напам'ять.""",
    "kk/cyrillic": """Таңертең өзен үстін қалың тұман басып, балықшылар ұзақ уақыт үйден шығуға батпады. Күн жоғары
көтерілгенде, олар қайықтарын суға түсіріп, арғы жағаға қарай баяу жүзді. Қария немересіне бұрын бұл жерде диірмен
болғанын, кешке бүкіл ауыл жиналатынын айтып берді. Бала бұл әңгімені жатқа білсе де, атасын зейін қойып тыңдады.""",
    "el/greek": """Το πρωί υπήρχε πυκνή ομίχλη πάνω από το ποτάμι και οι ψαράδες δίσταζαν για ώρα να βγουν από το σπίτι.
Όταν ο ήλιος ανέβηκε ψηλότερα, έριξαν τις βάρκες στο νερό και πήγαν αργά προς την απέναντι όχθη. Ο γέρος έλεγε στον
εγγονό του πως παλιά δούλευε εδώ ένας μύλος και τα βράδια μαζευόταν όλο το χωριό.""",
    "he/hebrew": """בבוקר עמד ערפל כבד מעל הנהר, והדייגים היססו זמן רב לצאת מהבית. כשהשמש עלתה גבוה יותר, הם הורידו את
הסירות אל המים וחתרו לאט אל הגדה הרחוקה. הזקן סיפר לנכדו שפעם פעלה כאן טחנה, ובערבים היה כל הכפר מתאסף סביבה. הילד הקשיב
בתשומת לב, אף שהכיר את הסיפור כמעט בעל פה.""",
    "ar/arabic": """في الصباح كان الضباب كثيفا فوق النهر، وتردد الصيادون طويلا قبل أن يخرجوا من بيوتهم. وعندما ارتفعت
الشمس أنزلوا القوارب إلى الماء وجدفوا ببطء نحو الضفة البعيدة. حكى الشيخ لحفيده أن طاحونة كانت تعمل هنا في الماضي، وأن
أهل القرية كانوا يجتمعون كل مساء. استمع الصبي باهتمام مع أنه يحفظ القصة.""",
    "hi/indic": """सुबह नदी के ऊपर घना कोहरा छाया था और मछुआरे देर तक घर से निकलने में हिचकते रहे।
जब सूरज ऊपर चढ़ा तो उन्होंने नावें पानी में उतारीं और धीरे धीरे दूसरे किनारे की ओर चल पड़े।
बूढ़े ने अपने पोते को बताया कि पहले यहाँ एक चक्की चलती थी और शाम को पूरा गाँव इकट्ठा होता था।""",
    "th/thai": """ตอนเช้ามีหมอกหนาปกคลุมแม่น้ำ ชาวประมงจึงลังเลอยู่นานกว่าจะออกจากบ้าน เมื่อดวงอาทิตย์ขึ้นสูง
พวกเขาก็นำเรือลงน้ำและพายช้าๆ ไปยังฝั่งตรงข้าม ชายชราเล่าให้หลานฟังว่าเมื่อก่อนที่นี่เคยมีโรงสี
และทุกเย็นคนทั้งหมู่บ้านจะมารวมตัวกัน""",
    "zh/cjk": """早晨河面上笼罩着浓雾，渔民们犹豫了很久才走出家门。太阳升高以后，他们把小船推下水，慢慢地划向对岸。
老人告诉孙子，从前这里有一座磨坊，每到傍晚全村的人都会聚在一起。男孩听得很认真，虽然这个故事他几乎能背下来。""",
    "ja/cjk": """朝、川の上には濃い霧が立ちこめていて、漁師たちはなかなか家を出られなかった。
日が高くなると、彼らは舟を水に下ろし、向こう岸へゆっくりと漕いでいった。
老人は孫に、昔ここには水車小屋があり、夕方には村じゅうの人が集まったものだと話した。""",
    "ko/cjk": """아침에 강 위로 짙은 안개가 끼어 어부들은 한참 동안 집을 나서지 못했다. 해가 높이 떠오르자 그들은 배를
물에 띄우고 건너편 기슭을 향해 천천히 노를 저었다. 노인은 손자에게 예전에 이곳에 방앗간이 있었고 저녁마다 온 마을
사람들이 모였다고 이야기해 주었다. 소년은 그 이야기를 거의 다 외우고 있었지만 귀 기울여 들었다.""",
    "hy/other": """Առավոտյան գետի վրա թանձր մառախուղ էր, և ձկնորսները երկար ժամանակ չէին համարձակվում տնից դուրս գալ։
Երբ արևը բարձրացավ, նրանք նավակները իջեցրին ջուրը և դանդաղ լողացին դեպի հեռավոր ափը։ Ծերունին թոռանը պատմում էր, որ
առաջ այստեղ ջրաղաց էր աշխատում, իսկ երեկոները հավաքվում էր ամբողջ գյուղը։""",
}
